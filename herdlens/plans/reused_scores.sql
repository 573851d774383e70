-- Scores with each distinct embedding content scored once and cache hits (reference for score_unseen).
WITH v AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
cls AS (SELECT vec_id, embedding, unnest(range(31)) AS c FROM v),
lg AS (SELECT vec_id, embedding, c,
              list_sum(list_transform(range(64), lambda j: CAST(embedding[j + 1] AS DOUBLE) * cos((c + 1) * (j + 1)))) AS logit FROM cls),
m AS (SELECT vec_id, embedding, MAX(logit) AS mx FROM lg GROUP BY vec_id, embedding),
best AS (SELECT lg.vec_id, lg.embedding, MIN(lg.c) FILTER (WHERE lg.logit = m.mx) AS c, SUM(exp(lg.logit - m.mx)) AS z
         FROM lg JOIN m ON lg.vec_id = m.vec_id AND lg.embedding = m.embedding GROUP BY lg.vec_id, lg.embedding)
SELECT vec_id, CAST(c AS INTEGER) AS predicted_class, 1.0 / z AS confidence, 'linear31-v1' AS model_version,
       vec_id <> MIN(vec_id) OVER (PARTITION BY embedding) AS cache_hit
FROM best
