-- Best class and softmax confidence of each eligible embedding under the 31-class cosine model (reference for score_batch).
WITH v AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
cls AS (SELECT vec_id, embedding, unnest(range(31)) AS c FROM v),
lg AS (
  SELECT vec_id, c,
         list_sum(list_transform(range(64), lambda j: CAST(embedding[j + 1] AS DOUBLE) * cos((c + 1) * (j + 1)))) AS logit
  FROM cls),
m AS (SELECT vec_id, MAX(logit) AS mx FROM lg GROUP BY vec_id),
best AS (SELECT lg.vec_id, MIN(lg.c) FILTER (WHERE lg.logit = m.mx) AS c,
                SUM(exp(lg.logit - m.mx)) AS z FROM lg JOIN m USING (vec_id) GROUP BY lg.vec_id)
SELECT vec_id, CAST(c AS INTEGER) AS predicted_class, 1.0 / z AS confidence, 'linear31-v1' AS model_version FROM best
