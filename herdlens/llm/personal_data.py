"""Personal data in texts: strict patterns, and a boosted-tree model that selects among looser candidates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.llm.boosting import BoostedTrees
from herdlens.llm.language import parts
from herdlens.llm.samples import part_of
from herdlens.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

# Strict forms. Each scan takes time in proportion to the text, whatever it holds.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@+]")

# Loose forms: an address with its signs spelt out or spaced, and any longer group of digits.
LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[\[(] ?at ?[\])]) ?[\w-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[\w-]{2,63}){1,4}", re.ASCII)
LOOSE_DIGITS = re.compile(r"(?<![\w+(])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,24}(?!\w)")

FEATURES = ["length", "digits", "groups", "longest_group", "dots", "dashes", "spaces", "brackets", "plus", "at_signs",
            "letter_before", "letter_after", "hint_before", "line_start"]
HINT_WORDS = re.compile(r"(?i)\b(mail|e-?mail|phone|tel|call|fax|mobile|card|visa|ip|address|contact|pay)\b")
CONTEXT = 30
PRECISION = 0.98
SCORE_STEPS = 10_000  # scores are told apart to this part of one when the threshold is chosen

Span = tuple[str, int, int]


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict forms, by kind; spans of one kind never overlap."""
    if not HINT.search(text):
        return []
    return [*_emails(text), *_addresses(text),
            *(("card", *m.span()) for m in CARD.finditer(text) if _is_card(m.group())),
            *(("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= _digits(m.group()) <= 15)]


def _emails(text: str) -> Iterator[Span]:
    """Look for the sign first, then to both sides of it, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - _run_length(text, free, at)
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))
        free = max(free, text.rfind("@", free, at) + 1) if at >= 0 else free


def _run_length(text: str, free: int, at: int) -> int:
    block = text[free:at]
    return len(block) - len(block.rstrip(LOCAL))


def _addresses(text: str) -> Iterator[Span]:
    """Numbers joined by dots, taken four at a time from the left."""
    for chain in DOTTED.finditer(text):
        numbers, start = chain.group().split("."), chain.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in four):
                yield "ip", start, end
            start = end + 1


def _digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def loose_spans(text: str) -> list[Span]:
    """Overlapping candidates of high recall, of the kind that their form comes closest to."""
    found: list[Span] = []
    if "@" in text or "at" in text and ("[" in text or "(" in text):
        found += [("email", *m.span()) for m in LOOSE_EMAIL.finditer(text)]
    for m in LOOSE_DIGITS.finditer(text) if HINT.search(text) else ():
        n = _digits(m.group())
        kind = "ip" if m.group().count(".") == 3 and n <= 12 else "card" if n > 12 else "phone"
        found.append((kind, *m.span()))
    return found


def apart_from(taken: list[Span], spans: list[Span]) -> list[Span]:
    """Those of the spans that overlap none of the taken ones, in any order of either."""
    ordered = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in ordered]
    furthest = [0, *accumulate((end for _, end in ordered), max)]  # of the first k spans
    return [s for s in spans if furthest[bisect_left(starts, s[2])] <= s[1]]


def _features(text: str, span: Span) -> list[float]:
    _, start, end = span
    inside, before = text[start:end], text[max(0, start - CONTEXT):start]
    groups = re.findall(r"[0-9]+", inside)
    return [float(x) for x in (
        end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0), inside.count("."),
        inside.count("-"), inside.count(" "), inside.count("("), "+" in inside, inside.count("@"),
        before[-1:].isalpha(), text[end:end + 1].isalpha(), bool(HINT_WORDS.search(before)), not before or before[-1] == "\n")]


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``id``, ``kind``, ``start``, ``end``, ``strict``.

    Positions count characters from 0, and ``end`` is exclusive. Spans of the strict
    forms are always reported. Of the loose candidates that overlap none of these, those
    are added that boosted trees score above a threshold. The trees learn by format and
    context only. Their positive examples are all strict spans, rewritten in place so that
    the strict forms miss them; the others are all loose candidates of forms that no
    rewriting gives, and those that look like personal data but have no word
    before them that speaks of it, such as order numbers. The threshold is the lowest with
    a precision of 0.98 on the half of the examples that the trees didn't see. If none has
    it, nothing is added.

    Each document also has a row without a span (NULL ``kind``), so none is lost. NULL
    text counts as empty. Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = cut_lineage(rows.mapInArrow(_candidates, f"id {kind}, kind string, start long, end long, strict boolean, shape string, "
                                        + ", ".join(f"{f} double" for f in FEATURES)))
    loose = found.where("not strict")
    trees, threshold = _select(loose, cut_lineage(_hidden_examples(rows)))
    chosen = trees.score(loose, "score").where(_step("score") >= threshold)
    columns = ["id", "kind", "start", "end", "strict"]
    return found.where("kind is null or strict").select(columns).unionByName(chosen.select(columns)).distinct()


def hidden_forms(kind: str, span: str) -> list[str]:
    """Other ways to write a strict span, which the strict forms miss."""
    if kind == "email":
        name, _, domain = span.partition("@")
        return [name + at + domain.replace(".", dot) for at, dot in ((" [at] ", " [dot] "), (" (at) ", " (dot) "), (" @ ", "."))]
    groups = re.findall(r"[0-9]+", span)
    if kind == "card":
        return [".".join(groups)] if len(groups) > 1 else []
    if kind != "phone":
        return []
    local = groups[1:] if len(groups) > 2 and len(groups[0]) <= 3 else groups
    forms = [span[1:], "-".join(local), ".".join(local), " ".join(local)]
    return forms + [f"({local[0]}) {'-'.join(local[1:])}"] * (len(local) > 1)


def _shape(span: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))


def _hidden_examples(rows: DataFrame) -> DataFrame:
    """Features and shapes of all rewritten strict spans, each in the context of the original."""
    return rows.select("text").mapInArrow(_rewritten, "shape string, " + ", ".join(f"{f} double" for f in FEATURES))


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches):
        found = [example for text in part.column("text").to_pylist() for span in strict_spans(text or "") for example in _rewrite(text, span)]
        kinds = [pa.string(), *[pa.float64()] * len(FEATURES)]
        columns = zip(*found) if found else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shape", *FEATURES])


def _rewrite(text: str, span: Span) -> Iterator[tuple]:
    """Shape and features of the loose candidates that the other forms of a strict span give."""
    kind, begin, end = span
    before, after = text[max(0, begin - CONTEXT):begin], text[end:end + CONTEXT]
    for form in hidden_forms(kind, text[begin:end]):
        changed, start = before + form + after, len(before)
        inside = lambda s: s[1] < start + len(form) and start < s[2]
        if not any(map(inside, strict_spans(changed))):
            for s in filter(inside, loose_spans(changed)):
                yield _shape(changed[s[1]:s[2]]), *_features(changed, s)


def _step(score: str) -> Column:
    return F.floor(F.col(score) * SCORE_STEPS)


def _select(loose: DataFrame, hidden: DataFrame) -> tuple[BoostedTrees, int]:
    """Trees, and the least step of a score that is enough.

    A candidate that looks like a rewritten span and follows a word such as "call" may be
    personal data, so it's no counterexample. Without such a word it is one.
    """
    alike = hidden.select("shape").distinct().withColumn("hint_before", F.lit(1.0))
    others = loose.join(alike, ["shape", "hint_before"], "left_anti")
    examples = cut_lineage(others.select(*FEATURES, F.lit(False).alias("valid"), part_of(F.struct("id", "start", "end"), 2).alias("half"))
                           .unionByName(hidden.select(*FEATURES, F.lit(True).alias("valid"), part_of(F.struct("shape", *FEATURES), 2).alias("half"))))
    trees = BoostedTrees(examples.where("half = 0"), FEATURES, "valid")
    steps = (trees.score(examples.where("half = 1"), "score").groupBy(_step("score").alias("step"))
             .agg(F.count("*").alias("n"), F.count_if("valid").alias("valid")).orderBy(F.desc("step")).collect())
    threshold, total, right = 2 * SCORE_STEPS, 0, 0
    for row in steps:
        total, right = total + row.n, right + row.valid
        if right >= PRECISION * total and (row is steps[-1] or row.step > SCORE_STEPS / 2):
            threshold = row.step
    return trees, threshold


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strict spans, and loose ones that overlap none of them, with shape and features."""
    names = ["id", "kind", "start", "end", "strict", "shape", *FEATURES]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), *[pa.float64()] * len(FEATURES)]
    for part in parts(batches):
        owner, found = [], []
        for i, text in enumerate(part.column("text").to_pylist()):
            text = text or ""
            strict = strict_spans(text)
            new = [(None, None, None, None, None, *[None] * len(FEATURES)), *((*s, True, None, *[None] * len(FEATURES)) for s in strict)]
            for span in apart_from(strict, loose_spans(text)):
                new.append((*span, False, _shape(text[span[1]:span[2]]), *_features(text, span)))
            owner += [i] * len(new)
            found += new
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
        yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner)), *columns], names)


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans (an array of structs with ``kind``, ``start``, ``end``) by their kind in brackets.

    Where spans overlap, the first one counts, and what a later one adds is removed too.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["out"], gap, mark).alias("out"), F.greatest(s["end"], done["at"]).alias("at"))

    return F.aggregate(ordered, start, step, lambda d: F.concat(d["out"], F.substring(text, (d["at"] + 1).cast("int"), F.length(text))))
