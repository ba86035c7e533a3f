"""Removing runs of lines that recur across a corpus, with built-in functions only.

Texts are cut into chunks where a rolling hash over the line hashes has a local minimum (Bjørner,
Blass and Gurevich, "Content-dependent chunking for differential compression", 2010). A cut depends
on the few lines around it only, so a shared passage is cut alike wherever it stands.

Those cuts seldom fall on the edges of a passage. So every window of two non-blank lines is also
counted over the whole corpus, and further cuts go where runs of repeated windows begin and end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    exists,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starwright.llm.expressions import let
from starwright.llm.tasks import broadcast_if_small, intermediates, stored
from starwright.operators.joins import lookup

_ADDED_COLUMNS = ("removed_chunks", "removed_lines")


def split_line_chunks(text: Column, window: int = 2, reach: int = 1) -> Column:
    """Cut a text into chunks of whole lines. Joined by line feeds, they give the text back.

    The rolling hash covers ``window`` lines. A chunk ends where it is lower than at the ``reach``
    lines on either side. So chunks have about ``2 * reach + 1`` lines, and at least ``reach + 1``
    unless the whole text is shorter.
    """

    def cut(lines: Column) -> Column:
        def chunk(ends: Column, i: Column) -> Column:
            return _join_lines(lines, coalesce(get(ends, i - 1), lit(0)), ends[i])

        ends = _find_chunk_ends(lines, window, reach)
        return let(ends, lambda ends: transform(ends, lambda _, i: chunk(ends, i)))

    return when(text.isNotNull(), let(split(text, "\n"), cut))


def _find_chunk_ends(lines: Column, window: int, reach: int) -> Column:
    def roll(hashes: Column) -> Column:
        def cyclic_polynomial(latest: Column, i: Column) -> Column:
            earlier = (
                _rotate_left(coalesce(get(hashes, i - age), lit(0)), age)
                for age in range(1, window)
            )
            return reduce(lambda total, term: total.bitwiseXOR(term), earlier, latest)

        return transform(hashes, cyclic_polynomial)

    def chunk_ends(rolled: Column) -> Column:
        def ends_chunk(end: Column) -> Column:
            around = (
                get(rolled, end - 1 + step) for step in range(-reach, reach + 1) if step
            )
            inside = end.between(reach + 1, size(rolled) - reach - 1)
            return (end == size(rolled)) | (inside & (rolled[end - 1] < least(*around)))

        return F.filter(sequence(lit(1), size(rolled)), ends_chunk)

    return let(let(transform(lines, lambda line: xxhash64(line)), roll), chunk_ends)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Remove from ``text`` every copy but the first of each run of two or more non-blank lines.

    First means lowest ``doc_id`` (null last), then earliest in the text. Fingerprints find the
    windows that may repeat; only those are shuffled and compared byte by byte, after each task has
    reduced its own copies to one. Blank lines go if they are inside a run, or all that is left.
    ``window`` and ``reach`` decide how many chunks a run counts as, not which lines go.

    Returns every row, with ``removed_chunks`` and ``removed_lines`` added in place of any columns of
    those names. Null, empty and one-line texts stay as they are, and a text that loses every line
    becomes empty. Rows with the same id and text are one document and get the same result; a tie
    between other rows goes by a hash of the text. Texts of any length are processed whole, and an
    empty table stays empty.
    """
    keyed = docs.select(
        struct(isnull("doc_id"), "doc_id", xxhash64("text")).alias("document"),
        struct("*").alias("row"),
    )
    lines = split("row.text", "\n")
    occurrences = keyed.select(
        "document", inline(let(lines, _line_pair_windows))
    ).select(
        struct("document", "span").alias("place"),
        xxhash64("chunk").alias("fingerprint"),
        "chunk",
    )
    with intermediates(docs.sparkSession) as store:
        copies = _find_duplicate_occurrences(occurrences, store).groupBy(
            "place.document"
        )
        removals = stored(
            copies.agg(sort_array(collect_set("place.span")).alias("gone")), "repeats"
        )

    def without_copies(lines: Column) -> Column:
        numbers = sequence(lit(0), size(lines) - 1)

        def keep_only(kept: Column) -> Column:
            # A removed chunk ends at a content-defined cut, or at the one before a line that stays.
            cuts = array_union(_find_chunk_ends(lines, window, reach), kept)
            ends = transform(array_except(numbers, kept), lambda i: i + 1)
            text = array_join(transform(kept, lambda i: lines[i]), "\n")
            return _result_struct(text, size(array_intersect(ends, cuts)), size(ends))

        def unless_blank(rest: Column) -> Column:
            return when(exists(rest, lambda i: lines[i].rlike(r"\S")), rest).otherwise(
                array()
            )

        return let(
            let(
                array_except(numbers, _duplicate_line_numbers(lines, col("gone"))),
                unless_blank,
            ),
            keep_only,
        )

    untouched = _result_struct(col("row.text"), lit(0), lit(0))
    outcome = when(isnull("gone"), untouched).otherwise(let(lines, without_copies))
    removals = broadcast_if_small(removals, size("gone") + 3)
    cleaned = lookup(keyed, removals, ["document"]).select(
        "row", inline(array(outcome))
    )
    columns = [
        col("text") if name.lower() == "text" else col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return cleaned.select(*columns, *_ADDED_COLUMNS)


def _line_pair_windows(lines: Column) -> Column:
    """Return the ``span`` and the text, ``chunk``, of the window from each non-blank line to the next."""

    def pairs(filled: Column) -> Column:
        def pair(last: Column, i: Column) -> Column:
            span = struct(filled[i].alias("start"), (last + 1).alias("end"))
            return struct(
                span.alias("span"),
                _join_lines(lines, filled[i], last + 1).alias("chunk"),
            )

        return transform(F.slice(filled, 2, size(filled)), pair)

    return let(
        F.filter(sequence(lit(0), size(lines) - 1), lambda i: lines[i].rlike(r"\S")),
        pairs,
    )


def _duplicate_line_numbers(lines: Column, spans: Column) -> Column:
    """Return the numbers of the lines in the sorted ``spans`` of later copies.

    Where one line stands three times in a row, a window overlaps its own first copy, which must stay.
    """

    def stands_apart(span: Column, i: Column) -> Column:
        start, end = span["start"], span["end"]
        before = greatest(2 * start + 1 - end, lit(0))
        follows_copy = get(spans, i - 1)["end"].eqNullSafe(start + 1)
        return follows_copy | (
            _join_lines(lines, before, start + 1) != _join_lines(lines, start, end)
        )

    apart = F.filter(spans, stands_apart)
    return flatten(
        transform(apart, lambda span: sequence(span["start"], span["end"] - 1))
    )


def _join_lines(lines: Column, start: Column, end: Column) -> Column:
    return array_join(F.slice(lines, start + 1, end - start), "\n")


def _find_duplicate_occurrences(
    occurrences: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``place`` of every occurrence whose ``chunk`` has the bytes of an earlier one."""
    places = store(occurrences.drop("chunk"))
    repeated = broadcast_if_small(
        store(places.groupBy("fingerprint").count().filter("count > 1").drop("count"))
    )
    suspects = occurrences.join(repeated, "fingerprint", "left_semi")
    originals = suspects.groupBy(col("chunk").cast("binary")).agg(
        F.min("place").alias("place")
    )
    return places.join(repeated, "fingerprint", "left_semi").join(
        originals, "place", "left_anti"
    )


def _result_struct(text: Column, chunks: Column, lines: Column) -> Column:
    return struct(
        text.alias("text"), chunks.alias("removed_chunks"), lines.alias("removed_lines")
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
