"""Fill-in-middle transformation: move a text's middle behind its suffix, and back.

A batch's texts are handled as one run of bytes. Every cut changes how far the bytes
after it move, so a difference array at the cuts, summed along the batch, gives each
byte's displacement. The output is scattered by it; the markers go into the gaps. The
way back finds the markers, sums the opposite differences and gathers the bytes.

Displacements are summed one block at a time, so memory stays near the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import raw_bytes, text_slices
from kirana.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
BLOCK = 1 << 20


def _draw(number: int, key: Column) -> Column:
    """The `number`th whole number below 2 ** 32 drawn from a document's key."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number - 7, 8), 16, 10).cast("long")


def plan_cuts(docs: DataFrame, seed: int = 1, share: float = 0.9, suffix_first: float = 0.2) -> DataFrame:
    """doc_id, text, n (its characters), form, prefix_chars and middle_chars.

    The draws depend on the seed and doc_id alone, so rows with the same id are cut alike;
    a null id counts as empty text. About `share` of the texts are transformed, and of those
    about `suffix_first` take the form spm, the others psm. Null texts count as empty. Empty
    texts and those that hold a marker are plain and have no cuts.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    first, second = (_draw(i, key) % (F.length(text) + 1) for i in (1, 2))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark.decode()))
    form = (
        F.when((text == "") | marked | (_draw(3, key) % 100 >= round(100 * share)), "plain")
        .when(_draw(4, key) % 100 < round(100 * suffix_first), "spm")
        .otherwise("psm")
    )
    planned = docs.select(
        "doc_id",
        text.alias("text"),
        F.length(text).cast("long").alias("n"),
        form.alias("form"),
        F.least(first, second).alias("prefix_chars"),
        F.abs(first - second).alias("middle_chars"),
    )
    cut = F.col("form") != "plain"
    return planned.withColumns({c: F.when(cut, F.col(c)) for c in ("prefix_chars", "middle_chars")})


def character_offsets(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The byte at which each of the characters `numbers` of UTF-8 data begins; its end for those beyond."""
    offsets = np.full(len(numbers), len(data), np.int64)
    seen = 0
    for lo in range(0, len(data), BLOCK):
        begins = np.flatnonzero((data[lo : lo + BLOCK] & 0xC0) != 0x80)
        here = (numbers >= seen) & (numbers < seen + len(begins))
        offsets[here] = lo + begins[numbers[here] - seen]
        seen += len(begins)
    return offsets


def _character_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Characters before each of the rising byte offsets `at`."""
    counts = np.zeros(len(at), np.int64)
    seen = 0
    for lo in range(0, len(data) + 1, BLOCK):
        sums = np.concatenate([[0], np.cumsum((data[lo : lo + BLOCK] & 0xC0) != 0x80)])
        here = (at >= lo) & (at < lo + BLOCK)
        counts[here] = seen + sums[at[here] - lo]
        seen += int(sums[-1])
    return counts


def _displacements(begins: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks (from, to, displacement of each byte) where the bytes from begins[i] on move by moves[i]."""
    steps = np.diff(moves, prepend=0)
    carried = 0
    for lo in range(0, size, BLOCK):
        hi = min(lo + BLOCK, size)
        steps_here = np.zeros(hi - lo, np.int64)
        first, last = np.searchsorted(begins, [lo, hi])
        np.add.at(steps_here, begins[first:last] - lo, steps[first:last])
        steps_here[0] += carried
        shift = np.cumsum(steps_here)
        carried = int(shift[-1])
        yield lo, hi, shift


def rearrange(texts: pa.Array, form: np.ndarray, prefix: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transformed texts' bytes end to end, and where each begins."""
    data, at = raw_bytes(texts)
    cut = form != "plain"
    before = _character_counts(data, at)[:-1]
    ends = np.stack([before + prefix, before + prefix + middle], 1)
    ends = character_offsets(data, np.where(cut[:, None], ends, -1).ravel()).reshape(-1, 2)
    ends[~cut] = at[1:][~cut, None]
    sizes = np.stack([ends[:, 0] - at[:-1], ends[:, 1] - ends[:, 0], at[1:] - ends[:, 1]], 1)
    out_at = at + 3 * MARK * np.concatenate([[0], np.cumsum(cut)])
    out = np.empty(out_at[-1], np.uint8)

    here, suffix_size = out_at[:-1], sizes[:, 2]
    early = form == "spm"
    # spm opens with the suffix; in psm it follows the prefix.
    prefix_to = here + MARK * cut + early * (MARK + suffix_size)
    suffix_to = np.where(early, here + MARK, here + 2 * MARK + sizes[:, 0])
    middle_to = here + 3 * MARK + sizes[:, 0] + suffix_size
    for mark, place in ((PREFIX, prefix_to), (SUFFIX, suffix_to), (MIDDLE, middle_to)):
        out[(place[cut] - MARK)[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    begins = np.stack([at[:-1], ends[:, 0], ends[:, 1]], 1).ravel()
    moves = np.stack([prefix_to, middle_to, suffix_to], 1).ravel() - begins
    for lo, hi, shift in _displacements(begins, moves, len(data)):
        out[np.arange(lo, hi) + shift] = data[lo:hi]
    return out, out_at


def put_back(outputs: pa.Array, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts' bytes end to end, and where each begins, from the outputs and their forms."""
    data, at = raw_bytes(outputs)
    cut = form != "plain"
    held = data.tobytes()
    marks = {m: np.array([held.index(m, a) for a in at[:-1][cut].tolist()], np.int64) for m in (PREFIX, SUFFIX, MIDDLE)}
    text_at = at - 3 * MARK * np.concatenate([[0], np.cumsum(cut)])
    # Where prefix, middle and suffix begin and end in the output; a plain text is all prefix.
    spans = np.stack([at[:-1], at[1:], at[1:], at[1:], at[1:], at[1:]], 1)
    early = form[cut] == "spm"
    spans[cut] = np.stack(
        [
            marks[PREFIX] + MARK, np.where(early, marks[MIDDLE], marks[SUFFIX]),
            marks[MIDDLE] + MARK, at[1:][cut],
            marks[SUFFIX] + MARK, np.where(early, marks[PREFIX], marks[MIDDLE]),
        ],
        1,
    )
    sizes = spans[:, 1::2] - spans[:, ::2]
    begins = (text_at[:-1, None] + np.cumsum(sizes, 1) - sizes).ravel()
    moves = spans[:, ::2].ravel() - begins
    out = np.empty(text_at[-1], np.uint8)
    for lo, hi, shift in _displacements(begins, moves, len(out)):
        out[lo:hi] = data[np.arange(lo, hi) + shift]
    return out, text_at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, buffers).cast(pa.string())


def _forms(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch["form"].to_pylist(), "U5")


def transform(planned: DataFrame) -> DataFrame:
    """The planned rows (see `plan_cuts`) with `output` in place of `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cuts = [batch[c].fill_null(0).to_numpy() for c in ("prefix_chars", "middle_chars")]
            output = _strings(*rearrange(batch["text"], _forms(batch), *cuts))
            yield pa.RecordBatch.from_arrays(
                [output if name == "text" else batch[name] for name in batch.schema.names],
                ["output" if name == "text" else name for name in batch.schema.names],
            )

    return planned.mapInArrow(run, _fields(planned).replace("`text` ", "`output` "))


def restore(transformed: DataFrame) -> DataFrame:
    """The transformed rows with `restored`: the text rebuilt from `output` and `form` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "output"):
            restored = _strings(*put_back(batch["output"], _forms(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])

    return transformed.mapInArrow(run, f"{_fields(transformed)}, restored string")


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Transform all documents and rebuild them; digests of both texts."""
    both = restore(transform(plan_cuts(read_table(spark, folder, "documents"))))
    return both.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
