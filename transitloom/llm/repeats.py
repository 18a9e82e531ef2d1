"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. With the corpus ordered by ID, a
byte is removed if it is in a window of `min_bytes` whose LPF is at least that long, meaning the window also occurs
earlier. This preserves first occurrences unless `keep_first` is false. Windows may overlap or belong to the same
document, and all are evaluated against the original input.

A passage of many short words can be shorter than `min_bytes`. The same search detects these using windows of
`min_words` words, ignoring differences in whitespace.

No corpus-wide suffix array is built. Matching suffixes share an anchor (see `passages`), so only those with a
recurring anchor are shuffled, and each task sorts its suffixes locally. Skewed anchors are salted across several
tasks, and the first occurrences from each task are then regrouped by longer anchors and compared again.

Rows with the same ID and text are treated as one document and get the same result. Different texts with the same
ID are ordered by hash. Nothing is removed from null, empty or short texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.corpus import (
    doc_id_sort_key,
    let,
    replace_text,
    get_shuffle_partitions,
    text_digest,
    document_struct,
    text_or_empty,
)
from transitloom.llm.passages import PASSAGE_SCHEMA, Search, fill_passages
from transitloom.llm.units import ByteUnits, Units, WordUnits
from transitloom.relational import union_by_name
from transitloom.scratch import store, stored_result

PASSAGES_PER_TASK = 4000


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    passages_per_task: int = PASSAGES_PER_TASK,
    min_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` bytes for each row.

    If `min_words` is set, also return `word_spans`: the maximal byte spans covered by repeats of that many words,
    including trailing whitespace and any whitespace before a text's first word. These spans are informational
    and do not affect `kept`.
    """
    texts = _select_texts(documents, F.col("doc_id"))
    df = _with_spans(
        texts,
        texts,
        "spans",
        _make_initial_search(min_bytes, ByteUnits, keep_first),
        passages_per_task,
    )
    content = F.col("text").cast("binary")
    n_bytes = F.length(content).cast("bigint")
    retained_bytes = _remove_spans(content, F.col("spans"))
    columns = "doc_id", n_bytes.alias("n_bytes"), "spans", retained_bytes.alias("kept")
    if min_words is None:
        return df.select(*columns)
    df = _with_spans(
        df,
        texts,
        "word_spans",
        _make_initial_search(min_words, WordUnits, keep_first),
        passages_per_task,
    )
    return df.select(*columns, "word_spans")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    passages_per_task: int = PASSAGES_PER_TASK,
) -> DataFrame:
    """Remove repeated substrings and drop rows whose entire text is removed.

    Multi-byte characters only partially covered by a span are preserved.
    """
    texts = _select_texts(documents, document_struct())
    df = _with_spans(
        texts,
        texts,
        "spans",
        _make_initial_search(min_bytes, ByteUnits, keep_first),
        passages_per_task,
    )

    def strip_repeats(content: Column) -> Column:
        return _remove_spans(
            content,
            F.transform("spans", lambda span: _align_span_to_characters(content, span)),
        ).cast("string")

    is_fully_removed = F.expr(
        "exists(spans, span -> span.end - span.start = octet_length(document.text))"
    )
    deduplicated_text = F.when(
        F.size("spans") > 0, let(F.col("document.text").cast("binary"), strip_repeats)
    )
    return replace_text(df.filter(~is_fully_removed), deduplicated_text)


def _select_texts(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    return documents.select(
        passthrough_col,
        doc_id_sort_key().alias("id"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )


def _make_initial_search(
    window_size: int, unit: type[Units], keep_first: bool
) -> Search:
    return Search(window_size, max(1, window_size * 3 // 4), keep_first, unit)


def _with_spans(
    df: DataFrame,
    texts: DataFrame,
    output_col: str,
    search: Search,
    passages_per_task: int,
) -> DataFrame:
    """Add `output_col` to `df` with each row's repeated spans, found by searching all `texts`."""
    if search.window < 1 or passages_per_task < 2:
        raise ValueError(
            "A repeat has at least one byte or word, and a task takes at least two passages."
        )
    spans_by_digest = _find_spans_by_digest(
        texts.selectExpr("id", "digest", "0L AS start", "binary(text) AS content"),
        search,
        passages_per_task,
    )
    is_duplicate = "id > first_id" if search.keep_first else "first_id IS NOT NULL"
    full_span = (
        "array(named_struct('start', 0L, 'end', CAST(octet_length(text) AS BIGINT)))"
    )
    joined = df.withColumn("whole", F.expr(full_span)).join(
        spans_by_digest.withColumnRenamed("spans", output_col), "digest", "left"
    )
    return joined.withColumn(
        output_col,
        F.expr(f"IF({is_duplicate}, whole, coalesce({output_col}, array()))"),
    ).drop("first_id")


@stored_result
def _find_spans_by_digest(
    texts: DataFrame, search: Search, passages_per_task: int
) -> DataFrame:
    """Return `spans` for texts with repeats and `first_id` for texts with exact duplicates, keyed by `digest`.

    Only the first copy of each text is searched, since later copies repeat it in full.
    """
    locations = store(texts.mapInArrow(search.locate, PASSAGE_SCHEMA))
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    duplicates = (
        locations.filter("start = 0")
        .groupBy("digest")
        .agg(*id_bounds)
        .filter("first_id < last_id")
    )
    return _merge_spans(
        _search_repeated_spans(locations, texts, search, passages_per_task)
    ).join(duplicates.drop("last_id"), "digest", "full")


def _search_repeated_spans(
    locations: DataFrame, texts: DataFrame, search: Search, passages_per_task: int
) -> DataFrame:
    """Return unmerged spans (`digest`, `start`, `end`) covering all repeats in the distinct texts."""
    candidates = _filter_recurring_passages(locations, passages_per_task).groupBy(
        "digest"
    )
    candidates = candidates.agg(
        F.collect_set(F.struct("start", "n_bytes", "anchor", "n_tasks")).alias("wanted")
    )
    distinct_texts = texts.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("start").alias("start"),
        F.any_value("content").alias("content"),
    )
    output_schema = locations.selectExpr(
        "id", "digest", "start", "n_bytes", "content", "anchor", "anchor AS n_tasks"
    ).schema
    passages = distinct_texts.join(candidates, "digest").mapInArrow(
        fill_passages, output_schema
    )

    span_dfs = []
    while True:
        salt = F.pmod(F.xxhash64("digest", "start", F.lit(len(span_dfs))), "n_tasks")
        partitioned = passages.repartition(
            get_shuffle_partitions(passages), "anchor", salt
        )
        partitioned = partitioned.sortWithinPartitions(
            "anchor", "id", "digest", "start"
        )
        match_results = store(
            partitioned.selectExpr("*", "n_tasks > 1 AS divided").mapInArrow(
                search.match, PASSAGE_SCHEMA
            )
        )
        span_dfs.append(
            match_results.filter("anchor IS NULL").selectExpr(
                "digest", "start", "start + n_bytes AS end"
            )
        )
        unresolved = match_results.filter("anchor IS NOT NULL")
        if unresolved.isEmpty():
            return union_by_name(span_dfs)
        passages = _filter_recurring_passages(unresolved, passages_per_task)
        search = search.narrowed()


def _filter_recurring_passages(
    passages: DataFrame, passages_per_task: int
) -> DataFrame:
    """Keep passages whose anchor occurs at least twice, adding `n_tasks`, the anchor's number of salt buckets."""
    location_hash = F.xxhash64("digest", "start")
    anchor_stats = passages.groupBy("anchor").agg(
        F.ceil(F.count("*") / passages_per_task).alias("n_tasks"),
        ((F.min(location_hash) != F.max(location_hash)) | F.bool_or("periodic")).alias(
            "recurs"
        ),
    )
    # Materialize the counts so the join input is a plain scan, which lets Spark split skewed anchor partitions.
    return passages.join(store(anchor_stats.filter("recurs").drop("recurs")), "anchor")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted `spans` array for each text."""
    window_prefix = (
        "PARTITION BY digest ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
        )
        .selectExpr(
            "*",
            "count_if(after_gap) OVER (PARTITION BY digest ORDER BY start, end) AS span",
        )
        .groupBy("digest", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`. The string cast is only for joining and does not alter any bytes."""

    def concat_gaps(content: Column, spans: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, i)["start"], F.length(content))
            return F.substring(content, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
        ).cast("binary")

    return let(
        content, lambda content: let(spans, lambda spans: concat_gaps(content, spans))
    )


def _align_span_to_characters(content: Column, span: Column) -> Column:
    """Shrink a byte span to UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        offsets = F.sequence(position, position + 3 * step)
        return F.get(
            F.filter(
                offsets,
                lambda offset: ~F.substring(content, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                ),
            ),
            0,
        )

    start = find_boundary(span["start"], 1)
    return F.struct(
        start.alias("start"),
        F.greatest(start, find_boundary(span["end"], -1)).alias("end"),
    )
