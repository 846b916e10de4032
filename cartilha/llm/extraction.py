"""Main text extraction from web pages by comparing pages from the same host (see `templates`).

Every page is used in template inference. Large hosts are hash-partitioned into cohorts of
pages, and each cohort infers its template independently, so task size does not depend on host size.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.llm.arrays import as_numpy
from cartilha.llm.frames import text_spans, sanitise_text
from cartilha.llm.markup import parse_page
from cartilha.llm.templates import MIN_PAGES, Template
from cartilha.operators.skew import join_lookup
from cartilha.runtime import choose_num_partitions

_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"

# Chunks of a split cohort overlap by this many pages, so that each has enough to infer a template.
_COHORT_OVERLAP_PAGES = 2 * MIN_PAGES

_ROWS_PER_BATCH = 32


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, cohort_chars: int = 16 << 20
) -> DataFrame:
    """Extract the main text from each row's `html`, returning its `page_id`, `url`, `text` and `n_chars`.

    The text has one article block per line, with character references decoded and whitespace
    collapsed. It is empty if the HTML is null or contains no article. A page with no host, or whose
    host has too few pages, has no template and falls back to its own markup. Duplicate rows are
    all returned with the same text, but identical pages count once in template inference. A cohort of
    unusually large pages is processed in chunks of about `cohort_chars` characters.
    """
    host = lower(regexp_extract(sanitise_text("url"), _HOST_PATTERN, 1))
    with_host_df = pages.select(
        "page_id", "url", sanitise_text("html").alias("html"), host.alias("host")
    )
    page_hash = xxhash64("page_id", "url", "html")
    cohort_counts_df = with_host_df.groupBy("host").agg(
        ceil(count_distinct(page_hash) / cohort_pages).alias("cohorts")
    )
    cohort = pmod(page_hash, coalesce("cohorts", lit(1)))
    with_cohort_df = join_lookup(
        with_host_df, cohort_counts_df.where("cohorts > 1"), ["host"]
    ).select(
        "page_id",
        "url",
        "host",
        cohort.alias("cohort"),
        page_hash.alias("draw"),
        col("html").cast("binary"),
    )
    schema = with_host_df.select(
        "page_id", "url", col("html").alias("text")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_cohorts(batches, 2 * cohort_pages, cohort_chars):
            distinct_html = list(dict.fromkeys(row["html"] for row in rows))
            text_by_html = dict(
                zip(
                    distinct_html,
                    Template(list(map(parse_page, distinct_html))).main_texts(),
                    strict=True,
                )
            )
            extracted = (
                row | {"text": text_by_html[row["html"]]}
                for row in rows
                for _ in range(row["copies"])
            )
            for batch_rows in batched(extracted, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        with_cohort_df.mapInArrow(
            _deduplicate_and_compress,
            with_cohort_df.schema.toNullable().add("copies", "long"),
        )
        .repartition(choose_num_partitions(pages), "host", "cohort")
        .sortWithinPartitions("host", "cohort", "draw")
        .mapInArrow(extract, schema)
        .withColumn("n_chars", length("text").cast("long"))
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each slice, count `copies` and compress HTML with Zstandard, which outperforms the shuffle codec."""
    compress = zstandard.ZstdCompressor().compress
    for batch in _slice_batches(batches):
        _, first_indices, copies = np.unique(
            as_numpy(batch["draw"]), return_index=True, return_counts=True
        )
        rows = batch.take(first_indices).append_column("copies", pa.array(copies))
        compressed_html = pa.array(
            map(compress, as_numpy(rows["html"])), rows["html"].type
        )
        yield rows.set_column(
            rows.schema.get_field_index("html"), "html", compressed_html
        )


def _iter_cohorts(
    batches: Iterable[pa.RecordBatch], max_pages: int, max_chars: int
) -> Iterator[list[dict]]:
    """Yield chunks of rows for template inference. Rows overlapping the previous chunk have `copies` set to 0."""
    for (host, _), rows in groupby(
        _iter_distinct_rows(batches), itemgetter("host", "cohort")
    ):
        overlap, chunk, num_chars = [], [], 0
        for row in rows:
            is_full = len(chunk) >= _COHORT_OVERLAP_PAGES and (
                len(chunk) >= max_pages or num_chars >= max_chars
            )
            if is_full or (chunk and not host):
                yield overlap + chunk
                overlap, chunk, num_chars = (
                    [
                        page | {"copies": 0}
                        for page in chunk[-_COHORT_OVERLAP_PAGES:]
                        if host
                    ],
                    [],
                    0,
                )
            chunk.append(row)
            num_chars += len(row["html"])
        yield overlap + chunk


def _iter_distinct_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Deduplicate sorted rows, decompressing `html` and summing `copies`."""
    decompress = zstandard.ZstdDecompressor().decompress
    input_rows = (row for batch in _slice_batches(batches) for row in batch.to_pylist())
    for _, duplicates in groupby(input_rows, itemgetter("draw", "page_id", "url")):
        row = next(duplicates)
        copies = row["copies"] + sum(duplicate["copies"] for duplicate in duplicates)
        yield row | {"html": decompress(row["html"]).decode(), "copies": copies}


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in text_spans(batch["html"])
    )
