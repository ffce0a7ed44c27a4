"""Removing lines that repeat across documents, with built-in functions only.

A text's lines end at line feeds; a null or empty text is one empty line. A line's *key* is the
line without ASCII white space at its ends and with A-Z in lower case, and lines are compared by
the 128-bit hash of their keys. Lines with an empty key always stay.

Every row is one document, so repeated rows count separately and get equal results. Each function
returns all rows of `docs`: `text` holds the lines that stay (empty if none do), and `n_lines` and
`n_dropped` are added. Other columns pass through, and those named like a result are replaced.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import prevent_filter_pushdown, materialize
from stationcast.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from stationcast.llm.line_runs import LineRuns
from stationcast.operators.joins import lookup_join
from stationcast.sources.storage import scratch_folder


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 3, fanout: int = 2
) -> DataFrame:
    """Drop, from every document, the lines that at least `min_documents` documents have.

    The corpus is hashed once and goes into fresh `LineRuns` as so many `batches`.
    """
    hashed = _hash_lines(docs)
    with scratch_folder(docs.sparkSession, "line-runs") as folder:
        runs = LineRuns(docs.sparkSession, folder, min_documents, fanout)
        for batch in range(batches):
            runs.add(
                batch,
                _count_documents_per_line(
                    hashed.filter(F.pmod("text_hash", F.lit(batches)) == batch)
                ),
            )
        return _drop_lines(
            docs,
            hashed,
            lookup_join(_explode_line_hashes(hashed), runs.common(), ["line_hash"]),
        )


def add_and_drop_common_lines(docs: DataFrame, runs: LineRuns, batch: int) -> DataFrame:
    """Add a batch to lasting `runs` and drop its lines that are common by now."""
    hashed = _hash_lines(docs)
    runs.add(batch, _count_documents_per_line(hashed))
    return _drop_lines(
        docs,
        hashed,
        lookup_join(_explode_line_hashes(hashed), runs.common(), ["line_hash"]),
    )


def add_and_keep_first_lines(docs: DataFrame, runs: LineRuns, batch: int) -> DataFrame:
    """Add a batch to lasting `runs` and keep a line only where it occurs for the first time ever.

    Within the batch, first means in the smallest `doc_id`, null before all others.
    """
    if runs.min_documents != 1:
        raise ValueError("Keeping first occurrences needs runs with min_documents = 1")
    hashed = _hash_lines(docs)
    unseen = runs.add(batch, _count_documents_per_line(hashed))
    lines = _explode_line_hashes(hashed)
    place = F.struct("doc_id", "text_hash", "line")
    firsts = lines.groupBy("line_hash").agg(F.min(place).alias("first"))
    firsts = firsts.join(unseen.hint("merge"), "line_hash", "left_semi")
    judged = lookup_join(lines, firsts, ["line_hash"], "left")
    return _drop_lines(docs, hashed, judged.filter(~place.eqNullSafe(F.col("first"))))


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_key() -> dict[str, Column]:
    """Hashes that find a row again. They include its id, so copies of a text are no hot key."""
    return {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("doc_id", "text")}


def _line_hash(line: Column) -> Column:
    # `lower` is much faster than `translate`, but beyond ASCII it would change more than A-Z.
    lowered = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.md5(F.btrim(lowered, F.lit(string.whitespace)))


def _is_non_blank(line_hash: Column) -> Column:
    return line_hash != F.md5(F.lit(""))


def _hash_lines(docs: DataFrame) -> DataFrame:
    hashes = F.transform(_split(F.col("text")), _line_hash)
    row_key = (column.alias(name) for name, column in _row_key().items())
    return materialize(docs.select("doc_id", *row_key, hashes.alias("hashes")))


def _explode_line_hashes(hashed: DataFrame) -> DataFrame:
    lines = hashed.select(
        "doc_id", *_row_key(), F.posexplode("hashes").alias("line", "line_hash")
    )
    return lines.filter(_is_non_blank(F.col("line_hash"))).withColumn(
        "line_hash", F.unhex("line_hash")
    )


def _count_documents_per_line(hashed: DataFrame) -> DataFrame:
    once_each = _explode_line_hashes(
        hashed.withColumn("hashes", F.array_distinct("hashes"))
    )
    return once_each.groupBy("line_hash").agg(F.count("*").alias("documents"))


def _drop_lines(docs: DataFrame, hashed: DataFrame, lines: DataFrame) -> DataFrame:
    row_key = _row_key()
    cuts = materialize(
        lines.groupBy(*row_key).agg(F.collect_set("line").alias("dropped"))
    )
    # A row's list may be long, so the size that allows a broadcast is counted in lines.
    size = cuts.agg(F.sum(F.size("dropped"))).first()[0] or 0
    keyed = pack_passthrough_columns(docs, **row_key)
    joined = lookup_join(
        keyed, cuts, list(row_key), "left", lookup_rows=size, keys_from=hashed
    )

    split = joined.withColumns(
        {
            "lines": _split(F.col("carried.text")),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    results = {
        "text": F.array_join(
            F.transform(kept, lambda line: F.col("lines")[line]), "\n"
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size("dropped").cast("long"),
    }
    return unpack_passthrough_columns(
        prevent_filter_pushdown(split, ["lines"]).withColumns(results), *results
    )
