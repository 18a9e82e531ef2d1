"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (IBLTs).

Each distinct paragraph's 64-bit digest is inserted into one cell in each of three rows. A cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs.
The difference is decoded by peeling: repeatedly removing the digests found in pure (single-digest) cells until
the table is empty (Goodrich and Mitzenmacher, 2011). If peeling stalls, the tables are rebuilt four times as wide.

A paragraph is a non-blank line; order and duplicates are ignored. Null, empty and blank texts have no paragraphs
and compare equal. These are native row-level Spark expressions: they need no UDFs, shuffles or other columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.corpus import let

# Cells per row of a stored fingerprint. Usually enough to decode a diff of up to twice this many paragraphs.
SKETCH_WIDTH = 32
_SKETCH_ROWS = 3
_WIDTH_GROWTH_FACTOR = 4
# The widest table has far more cells than a text can have paragraphs. Empty cells are not stored.
_MAX_RETRIES = 16
_PEELING_ROUNDS = 48
_CELLS_SCHEMA = "array<struct<cell: bigint, count: int, digest: bigint, checksum: int>>"


def build_sketch(text: Column) -> Column:
    """Build a struct of the text's paragraph `digests` and the non-empty `cells` of their IBLT."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S")
    )
    digests = F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )
    return let(
        digests,
        lambda arr: F.struct(
            arr.alias("digests"), _build_table(arr, F.lit(SKETCH_WIDTH)).alias("cells")
        ),
    )


def fingerprint(sketch: Column) -> Column:
    """Serialise a sketch's IBLT to a bounded-length string: the row width followed by each non-empty cell."""
    cells = F.transform(
        sketch["cells"],
        lambda cell: F.concat_ws(
            ":", cell["cell"], cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return F.concat_ws(" ", F.lit(SKETCH_WIDTH), cells)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row. Identical texts have identical fingerprints."""
    return documents.select(
        "doc_id", fingerprint(build_sketch(F.col("text"))).alias("fingerprint")
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints like `compare_sketches`. Return null if the diff is too large to decode."""

    def compare(old_cells: Column) -> Column:
        n_old = (
            F.aggregate(old_cells, F.lit(0), lambda acc, cell: acc + cell["count"])
            / _SKETCH_ROWS
        )
        return let(
            _peel(old_cells, _parse_fingerprint(new), F.lit(SKETCH_WIDTH)),
            lambda decoded: _build_diff(decoded, n_old),
        )

    return let(_parse_fingerprint(old), compare)


def compare_sketches(old: Column, new: Column) -> Column:
    """Compute the diff between two sketches, which should be plain column references.

    Returns a struct of the `removed` and `added` digests, the row `width` at which peeling succeeded, and
    `likeness`, the Jaccard similarity of the two paragraph sets (0 to 1).
    """

    def retry_if_incomplete(attempt: Column, _: Column) -> Column:
        def peel_at_width(width: Column) -> Column:
            return _peel(
                _build_table(old["digests"], width),
                _build_table(new["digests"], width),
                width,
            )

        return F.when(attempt["complete"], attempt).otherwise(
            let(attempt["width"] * _WIDTH_GROWTH_FACTOR, peel_at_width)
        )

    first_attempt = _peel(old["cells"], new["cells"], F.lit(SKETCH_WIDTH))
    return _iterate(
        _MAX_RETRIES,
        first_attempt,
        retry_if_incomplete,
        lambda decoded: _build_diff(decoded, F.size(old["digests"])),
    )


def _iterate(
    n_steps: int,
    initial: Column,
    step: Callable[..., Column],
    finish: Callable[[Column], Column],
) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(n_steps)), initial, step, finish)


def _make_cell(
    cell_id: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        cell_id.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _digest_to_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's cell entries, one per IBLT row."""
    cell_ids = (
        F.pmod(F.xxhash64(digest, F.lit(row)), width) * _SKETCH_ROWS + row
        for row in range(_SKETCH_ROWS)
    )
    return F.array(
        *(_make_cell(cell_id, count, digest, F.hash(digest)) for cell_id in cell_ids)
    )


def _build_table(digests: Column, width: Column) -> Column:
    return _merge_cell_entries(
        F.flatten(
            F.transform(
                digests, lambda digest: _digest_to_entries(digest, F.lit(1), width)
            )
        )
    )


def _merge_cell_entries(entries: Column) -> Column:
    """Sort and merge entries by cell, dropping cells that cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digest", "checksum")
        )
        return _make_cell(acc["cell"], acc["count"] + entry["count"], digest, checksum)

    def merge_runs(sorted_entries: Column) -> Column:
        def reduce_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                add_entry,
            )

        def mark_run_end(entry: Column, i: Column) -> Column:
            return F.when(
                entry["cell"] == F.get(sorted_entries, i + 1)["cell"], 0
            ).otherwise(i + 1)

        return let(
            F.array_remove(F.transform(sorted_entries, mark_run_end), 0),
            lambda ends: F.transform(
                ends,
                lambda end, i: reduce_run(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), end
                ),
            ),
        )

    cells = let(F.sort_array(entries), merge_runs)
    return F.filter(
        cells,
        lambda cell: (cell["digest"] != 0)
        | (cell["count"] != 0)
        | (cell["checksum"] != 0),
    )


def _peel(old_cells: Column, new_cells: Column, width: Column) -> Column:
    """Decode the difference of two IBLTs. Return the digests `found` (count 1 or -1) and a `complete` flag."""

    def find_pure_digests(cells: Column) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell["checksum"] == F.hash(cell["digest"])),
        )
        return F.transform(
            pure_cells,
            lambda cell: F.struct(
                cell["digest"].alias("digest"), cell["count"].alias("count")
            ),
        )

    def build_state(cells: Column, found: Column) -> Column:
        def to_struct(cells: Column) -> Column:
            return F.struct(
                cells.alias("cells"),
                _deduplicate_array(find_pure_digests(cells)).alias("lone"),
                found.alias("found"),
            )

        return let(cells, to_struct)

    def peel_once(state: Column, _: Column) -> Column:
        removals = F.flatten(
            F.transform(
                state["lone"],
                lambda entry: _digest_to_entries(
                    entry["digest"], -entry["count"], width
                ),
            )
        )
        next_state = build_state(
            _merge_cell_entries(F.concat(state["cells"], removals)),
            F.concat(state["found"], state["lone"]),
        )
        return F.when(F.size(state["lone"]) > 0, next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        is_complete = F.size(state["cells"]) == 0
        return F.struct(
            state["found"].alias("found"),
            is_complete.alias("complete"),
            width.cast("bigint").alias("width"),
        )

    negated = F.transform(
        new_cells,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    empty_digests = F.array().cast("array<struct<digest: bigint, count: int>>")
    return _iterate(
        _PEELING_ROUNDS,
        build_state(_merge_cell_entries(F.concat(old_cells, negated)), empty_digests),
        peel_once,
        build_result,
    )


def _deduplicate_array(items: Column) -> Column:
    """Deduplicate an array by sorting it, since `array_distinct` takes quadratic time on structs."""
    return let(
        F.sort_array(items),
        lambda arr: F.filter(arr, lambda item, i: ~item.eqNullSafe(F.get(arr, i - 1))),
    )


def _build_diff(decoded: Column, n_old: Column) -> Column:
    def select_digests(sign: int) -> Column:
        return F.filter(decoded["found"], lambda entry: entry["count"] == sign)[
            "digest"
        ]

    removed = select_digests(1)
    added = select_digests(-1)
    similarity = F.coalesce(
        F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
    )
    fields = {
        "removed": removed,
        "added": added,
        "width": decoded["width"],
        "likeness": similarity,
    }
    return F.when(
        decoded["complete"],
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )


def _parse_fingerprint(encoded: Column) -> Column:
    fields = F.filter(
        F.transform(F.split(encoded, " "), lambda cell: F.split(cell, ":")),
        lambda _, i: i > 0,
    )
    return F.transform(
        fields, lambda cell: _make_cell(cell[0], cell[1], cell[2], cell[3])
    ).cast(_CELLS_SCHEMA)
