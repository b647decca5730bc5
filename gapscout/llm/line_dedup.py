"""Removing runs of lines that appeared earlier in the corpus, found by winnowing. Built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest line hash of every window of lines.
Equal windows choose the same line, so every repeated run is certain to share a fingerprint with its
original, while only a part of the lines is shuffled. Texts are shuffled once, to meet their deletions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.corpus import document_key, text_or_empty
from gapscout.llm.grouping import with_group_aggregates
from gapscout.sources.scratch import materialize


def remove_repeated_runs(
    docs: DataFrame, min_run: int = 3, long_line_words: int | None = 50
) -> DataFrame:
    """Delete every run of ``min_run`` or more lines that also starts at an earlier place in the corpus.

    Places are ordered by ``doc_id``, null last, and then by line, so a document can repeat itself and
    the first occurrence of a line always stays. Fewer lines, down to one, also count as a run if they
    have more than ``long_line_words`` words together. Lines are compared without the white space around
    them, by 128 bits of hash. Blank lines are skipped when comparing and are deleted only inside a run.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_lines``,
    ``removed_runs`` (``first_line`` and ``last_line``, from 0) and ``repeats_of``, the ids of the
    documents that have the originals. Null and empty texts come back unchanged, and texts of any
    length are read whole. Rows equal in id and text are one document and get the same result;
    different texts under one id are ordered by their hash. Other columns are ignored, whatever their
    names. No rows give no rows.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    keyed = docs.select(document_key().alias("doc"), "text")
    hashed = materialize(_hash_lines(keyed, min_run, long_line_words))
    shared = with_group_aggregates(
        winnow(hashed, min_run),
        ["fingerprint"],
        ["doc", "place"],
        {"uses": (F.sum, F.lit(1))},
        having="uses > 1",
    )
    anchors = shared.groupBy("doc").agg(F.collect_set("place").alias("anchors"))
    spans = _extend_matches(hashed.join(anchors, "doc"), min_run, long_line_words)
    spans = spans.withColumn("place", F.struct("doc", "first_line"))
    repeats = with_group_aggregates(
        spans, ["hash", "check"], ["place"], {"original": (F.min, "place")}
    )
    return _delete_runs(keyed, _merge_into_runs(repeats.filter("place > original")))


def _hash_lines(
    keyed: DataFrame, min_run: int, long_line_words: int | None
) -> DataFrame:
    """Per document, arrays over its non-blank lines, and the places in them of the ``long_lines``.

    A run of fewer than ``min_run`` lines fills no window, so its first line with the most ``words``
    stands for it. A line's words are counted only until they make it a run by itself.
    """
    trimmed = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, number: F.struct(
            number.alias("number"), F.btrim(line, F.lit(" \t\r\f\v")).alias("body")
        ),
    )
    words = (
        "0"
        if long_line_words is None
        else rf"size(split(line.body, r'\s+', {long_line_words + 1:d}))"
    )
    hashed = keyed.select(
        "doc", F.filter(trimmed, lambda line: line.body != "").alias("lines")
    ).selectExpr(
        "doc",
        "lines.number AS numbers",
        "transform(lines, line -> xxhash64(line.body)) AS hashes",
        "transform(lines, line -> xxhash64(1, line.body)) AS checks",
        f"transform(lines, line -> {words}) AS words",
    )
    longest = [
        f"""transform(
            filter(transform(words, (count, start) -> start), start -> {_is_removable_run_sql(lines, min_run, long_line_words)}),
            start -> int(start - 1 + array_position(
                slice(words, start + 1, {lines}), array_max(slice(words, start + 1, {lines})))))"""
        for lines in range(1, min_run)
    ]
    return hashed.selectExpr(
        "*",
        f"cast(concat({', '.join(['array()', *longest])}) AS array<int>) AS long_lines",
    )


def _is_removable_run_sql(lines: int, min_run: int, long_line_words: int | None) -> str:
    """Whether the document has so many ``lines`` from ``start`` on, and they are enough to be deleted."""
    inside = f"start >= 0 AND start + {lines} <= size(words)"
    if lines >= min_run:
        return inside
    total = f"aggregate(slice(words, start + 1, {lines}), 0L, (total, count) -> total + count)"
    return (
        "false"
        if long_line_words is None
        else f"CASE WHEN {inside} THEN {total} END > {long_line_words:d}"
    )


def winnow(hashed: DataFrame, window: int) -> DataFrame:
    """``doc``, ``place`` and ``fingerprint`` of each long line and each window's leftmost smallest hash."""
    windows = f"transform(hashes, (hash, start) -> slice(hashes, start + 1, {window}))"
    minima = f"""transform(
        filter({windows}, lines -> size(lines) = {window}),
        (lines, start) -> int(start + array_position(lines, array_min(lines)) - 1))"""
    fingerprints = f"transform(array_union({minima}, long_lines), place -> struct(place, hashes[place]))"
    return hashed.selectExpr("doc", f"inline({fingerprints}) AS (place, fingerprint)")


def _extend_matches(
    anchored: DataFrame, min_run: int, long_line_words: int | None
) -> DataFrame:
    """Grow each shared fingerprint backwards and forwards, in every way that makes a run of up to ``min_run`` lines.

    Equal spans then find each other by their hash. That compares an occurrence with all others of
    its fingerprint without forming pairs, and a longer match is the chain of its overlapping spans.
    """

    def spans(lines: int) -> str:
        reached = f"array_distinct(flatten(transform(anchors, place -> sequence(place - {lines - 1}, place))))"
        starts = f"filter({reached}, start -> {_is_removable_run_sql(lines, min_run, long_line_words)})"
        return f"""transform({starts}, start -> named_struct(
            'first_line', numbers[start],
            'last_line', numbers[start + {lines - 1}],
            'hash', xxhash64(slice(hashes, start + 1, {lines})),
            'check', xxhash64(slice(checks, start + 1, {lines}))))"""

    return anchored.selectExpr(
        "doc", f"inline(concat({', '.join(map(spans, range(1, min_run + 1)))}))"
    )


def _merge_into_runs(repeats: DataFrame) -> DataFrame:
    """One row per document that loses lines. Its arrays are no longer than the document has lines."""
    gone = repeats.groupBy("doc").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(first_line, last_line))))) AS gone"
        ),
        F.expr("sort_array(collect_set(original.doc.doc_id)) AS repeats_of"),
    )
    edges = {
        "first_line": F.expr(
            "filter(gone, (line, place) -> NOT get(gone, place - 1) <=> line - 1)"
        ),
        "last_line": F.expr(
            "filter(gone, (line, place) -> NOT get(gone, place + 1) <=> line + 1)"
        ),
    }
    return gone.withColumns(edges).selectExpr(
        "doc",
        "size(gone) AS removed_lines",
        "arrays_zip(first_line, last_line) AS runs",
        "repeats_of",
    )


def _delete_runs(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    # The outer transform only names the split text, which would otherwise be split again for every gap.
    remaining = r"""transform(array(split(text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(runs.last_line, -1),
        array_append(runs.first_line, size(lines)),
        (ended, begins) -> slice(lines, ended + 2, begins - ended - 1))), '\n'))[0]"""
    return keyed.join(runs.hint("shuffle_hash"), "doc", "left").selectExpr(
        "doc.doc_id",
        f"if(runs IS NULL, text, {remaining}) AS text",
        "bigint(coalesce(removed_lines, 0)) AS removed_lines",
        "coalesce(runs, array()) AS removed_runs",
        "coalesce(repeats_of, array()) AS repeats_of",
    )
