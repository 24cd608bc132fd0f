"""Fill-in-the-middle training texts: a text cut at two places and put together in another order.

The units of a text (code points, or matches of a pattern such as words) form an
indexable skip list. Each link of an express lane knows how many units and how many
code points it passes, so that descending from the top lane by the widths passed so
far finds the code point at which any unit starts.

The two cuts, the form and their chances follow from a digest of the row's id alone:
equal ids are cut alike in every run. NULL texts count as empty, and empty texts stay
plain, as do texts that hold one of the marks themselves. A NULL id counts as empty text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
CHANGED_PERCENT = 90  # of the texts that can be changed
SUFFIX_FIRST_PERCENT = 20  # of the changed ones
LANE_STEP = 16  # units that a link of the next lane passes, on average

ADDED = "n_units long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """The units of a text, found by rank over express lanes.

    ``widths`` holds the code points of each unit. Which units rise to the
    next lane is drawn at random; it changes how far a search walks, never
    what it finds.
    """

    def __init__(self, widths: np.ndarray, rng: np.random.Generator):
        self.lanes = [(np.broadcast_to(np.int64(1), len(widths)), widths, None)]
        while len(self.lanes[-1][1]) > LANE_STEP:
            units, points, _ = self.lanes[-1]
            risen = np.flatnonzero(rng.integers(0, LANE_STEP, len(points), np.uint8) == 0)
            below = np.union1d([0], risen)  # every lane starts at the head
            self.lanes.append((np.add.reduceat(units, below), np.add.reduceat(points, below, dtype=np.int64), below))

    def code_points_before(self, rank: int) -> int:
        """How many code points stand before the unit of this rank, or in all units if there is none."""
        at = units = points = 0
        for unit_widths, point_widths, below in reversed(self.lanes):
            while at < len(unit_widths) and units + unit_widths[at] <= rank:
                units += int(unit_widths[at])
                points += int(point_widths[at])
                at += 1
            if below is not None:
                # Past the last link of a lane, the search is past the last link of all lanes.
                at = int(below[at]) if at < len(below) else len(self.lanes[0][1])
        return points


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit; a pattern's matches also take the text up to the next match."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [match.start() for match in unit.finditer(text)]
    return np.diff([0, *starts[1:], len(text)]) if starts else np.array([len(text)][: len(text)], np.int64)


def rearranged(text: str, key: str, unit: re.Pattern | None, rng: np.random.Generator) -> tuple:
    """The units, form, code points of prefix and middle, and output of one text."""
    widths = unit_widths(text, unit)
    drawn = hashlib.sha256(key.encode()).hexdigest()
    first, second, change, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= CHANGED_PERCENT or any(mark in text for mark in MARKS):
        return len(widths), "plain", None, None, text
    units = SkipList(widths, rng)
    ranks = sorted((first % (len(widths) + 1), second % (len(widths) + 1)))
    a, b = (units.code_points_before(rank) for rank in ranks)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return len(widths), "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(widths), "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str | None = None, seed: int = 1
) -> DataFrame:
    """``docs`` with a text for fill-in-the-middle training from each text.

    Adds n_units, form (plain, psm: prefix, suffix, middle, or spm: suffix,
    prefix, middle), the code points of prefix and middle (NULL if plain) and
    output, replacing columns of these names. Texts are cut between code
    points, or before matches of the pattern ``unit``.
    """
    pattern = re.compile(unit) if unit else None
    new = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c not in new.names]
    # The operator's own inputs travel apart, so that it can replace columns of any name.
    inputs = [F.col(id_column).cast("string").alias("_key"), F.col(text_column).alias("_text")]
    arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng()
        for batch in batches:
            for start, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                rows = [
                    rearranged(text or "", f"{seed}:{key or ''}", pattern, rng)
                    for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                ]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), arrow, strict=True)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[2:], *columns], [*kept, *new.names])

    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    return docs.select(*inputs, *kept).mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an output and its form."""

    def parts(*marks: str) -> str:
        return "(?s)^" + "".join(f"{mark}(.*?)" for mark in marks[:-1]) + f"{marks[-1]}(.*)\\z"

    return (
        F.when(form == "psm", F.regexp_replace(output, parts(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, parts(SUFFIX, PREFIX, MIDDLE), "$2$3$1"))
        .otherwise(output)
    )


def middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cuts of every document's fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
