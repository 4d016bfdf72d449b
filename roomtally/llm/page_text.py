"""Extract the main text of web pages by diffing each against the nearest URL on the same host.

Pages with similar paths share a template. Each page is paired with a neighbour in its host's path
order, their lines are aligned by longest common subsequence, and the shared lines are removed.
Diffing alone would keep ads and comments, which vary between pages, and would remove a sentence
that two articles happen to share. Semantic markup handles both cases where present: elements marked
as boilerplate are dropped first, and prose inside an ``<article>`` is never removed. Lines outside
the article are also aligned, because they reveal the template to a neighbour with no article markup.

Pages are parsed once and their lines are shuffled once, into URL range partitions of roughly equal
size regardless of host skew. The first and last page of each range are replicated to the adjacent
range, so pairing does not depend on the partition boundaries.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, pairwise, repeat, tee
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    xxhash64,
)

from roomtally.llm.alignment import find_common_line_indices
from roomtally.llm.batches import CHUNK_BYTES, map_texts
from roomtally.llm.html_lines import LineRole, extract_page_lines
from roomtally.llm.urls import url_host, url_path

_LINES_TYPE = pa.list_(pa.struct({"text": pa.string(), "role": pa.int8()}))
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "deleted_lines": pa.int64(),
    }
)
_ROW_BYTES = 32
_SAMPLES_PER_RANGE = 32

Page = Mapping[str, Any]


def _assign_overlapping_ranges(pages: DataFrame, num_ranges: int) -> DataFrame:
    """Assign each page a ``range`` based on its sort key, ``place``.

    Boundary pages are also replicated to the adjacent range, with ``is_guest`` set on the replica.
    """
    sort_keys_df = pages.select("place")
    sample_interval = max(1, sort_keys_df.count() // (num_ranges * _SAMPLES_PER_RANGE))
    sampled_df = sort_keys_df.filter(
        pmod(xxhash64("place"), lit(sample_interval)) == 0
    ).distinct()
    sampled_keys = sorted(sampled_df.toArrow()["place"].to_pylist())
    step = len(sampled_keys) // num_ranges + 1
    boundaries = sampled_keys[step::step]

    @arrow_udf("int")
    def get_range_id(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in batch.to_pylist()], pa.int32()
        )

    keys_by_range = sort_keys_df.select(
        "place", get_range_id("place").alias("range")
    ).groupBy("range")
    range_bounds = sorted(keys_by_range.agg(F.min("place"), F.max("place")).collect())
    replica_ranges: dict[str, list[int]] = {}
    for (lower_range, _, last_key), (upper_range, first_key, _) in pairwise(
        range_bounds
    ):
        replica_ranges.setdefault(last_key, []).append(upper_range)
        replica_ranges.setdefault(first_key, []).append(lower_range)

    @arrow_udf("array<int>")
    def get_target_ranges(batch: pa.Array) -> pa.Array:
        range_ids = [
            [bisect_right(boundaries, key), *replica_ranges.get(key, ())]
            for key in batch.to_pylist()
        ]
        return pa.array(range_ids, pa.list_(pa.int32()))

    assigned_df = pages.withColumn("ranges", get_target_ranges("place"))
    assigned_df = assigned_df.select(
        "*", posexplode_outer("ranges").alias("visit", "range")
    )
    return assigned_df.withColumn("is_guest", col("visit") > 0).drop("ranges", "visit")


def _diff_page(
    page: Page, neighbours: Sequence[Page | None], duplicate_threshold: float
) -> dict[str, Any]:
    """Remove unmarked lines shared with the closest same-host neighbour that is not a duplicate."""
    lines = [line["text"] for line in page["lines"]]
    roles = [line["role"] for line in page["lines"]]
    content_lengths = {
        i: len(line) for i, line in enumerate(lines) if roles[i] != LineRole.AROUND
    }
    candidates = [
        other for other in neighbours if other and other["host"] == page["host"] != ""
    ]
    candidates.sort(
        key=lambda other: -len(commonprefix([page["place"], other["place"]]))
    )
    partner_id, deleted_indices = None, set()
    for other in candidates:
        common_indices = find_common_line_indices(
            lines, [line["text"] for line in other["lines"]]
        )
        if sum(
            content_lengths.get(i, 0) for i in common_indices
        ) < duplicate_threshold * sum(content_lengths.values()):
            partner_id = other["page_id"]
            deleted_indices = {
                i for i in common_indices if roles[i] == LineRole.UNMARKED
            }
            break
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "text": "\n".join(
            lines[i] for i in content_lengths if i not in deleted_indices
        ),
        "partner_id": partner_id,
        "deleted_lines": len(deleted_indices),
    }


def _iter_page_diffs(
    sorted_rows: Iterable[Page], duplicate_threshold: float
) -> Iterator[dict[str, Any]]:
    """Yield a diff for each row except boundary replicas; duplicate rows share their neighbours."""
    pages = (
        {**page, "rows": sum(1 for _ in duplicates)}
        for page, duplicates in groupby(sorted_rows)
    )
    prev_iter, current_iter, next_iter = tee(chain([None], pages, [None]), 3)
    for prev_page, page, next_page in zip(
        prev_iter, islice(current_iter, 1, None), islice(next_iter, 2, None)
    ):
        if not page["is_guest"]:
            yield from repeat(
                _diff_page(page, (prev_page, next_page), duplicate_threshold),
                page["rows"],
            )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_lines(html) for html in pages.to_pylist()], _LINES_TYPE
    )


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.9) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``partner_id`` and ``deleted_lines`` per row.

    The partner is the previous or next page in path order, whichever shares the longer path prefix;
    ties go to the previous page. A neighbour containing at least the ``duplicate_threshold``
    fraction of the page's text is skipped as a near-duplicate, since it reveals nothing about the
    template. A page with no partner, such as one without a URL, is extracted using markup alone.
    Null or empty ``html`` gives empty text. Duplicate rows each produce the same output row, ids
    may be null, and other columns are ignored.
    """

    def diff_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        buffer, buffer_size = [], 0
        for page in _iter_page_diffs(rows, duplicate_threshold):
            buffer.append(page)
            buffer_size += len(page["text"]) + len(page["url"] or "") + _ROW_BYTES
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _EXTRACTED_SCHEMA)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _EXTRACTED_SCHEMA)

    page_id = col("page_id").cast("bigint")
    parsed_df = pages.select(
        page_id,
        make_valid_utf8("url").alias("url"),
        url_host("url").alias("host"),
        concat_ws("#", url_host("url"), url_path("url"), page_id.cast("string")).alias(
            "place"
        ),
        map_texts(
            "html", _parse_pages, "array<struct<text: string, role: tinyint>>"
        ).alias("lines"),
    )
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = _assign_overlapping_ranges(
        parsed_df, num_partitions
    ).repartitionById(num_partitions, "range")
    return partitioned_df.sortWithinPartitions("place", "url", "lines").mapInArrow(
        diff_partition,
        "page_id bigint, url string, text string, partner_id bigint, deleted_lines bigint",
    )
