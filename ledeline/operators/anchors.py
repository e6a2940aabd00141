"""Extract anchors from HTML page bodies without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from ledeline.operators import markup
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.schemas import BOOLEAN, INT, STRING, build_schema

# markup_id is shared by anchors on a page that have identical attributes and inner markup.
# child_src is the src of the anchor's only child, if that child is an element.
ANCHOR_SCHEMA = build_schema(
    pos=INT, href=STRING, text=STRING, markup_id=INT, child_src=STRING
)

# The element contains n_anchors anchors, starting at first_pos.
# followed_by_anchor is true if the node immediately after it is an element containing an anchor.
LANDMARK_SCHEMA = build_schema(
    first_pos=INT,
    n_anchors=INT,
    text=STRING,
    has_image=BOOLEAN,
    is_empty=BOOLEAN,
    followed_by_anchor=BOOLEAN,
)

# The first headline container, the page's first splash font and the first one inside the container; null if absent.
MARKUP_SCHEMA = build_schema(
    anchors=ArrayType(ANCHOR_SCHEMA),
    container=LANDMARK_SCHEMA,
    page_font=LANDMARK_SCHEMA,
    container_font=LANDMARK_SCHEMA,
)

# Parsed pages use several times the memory of their HTML, so parse only about this many bytes at a time.
_BYTES_PER_SLICE = 512 * 1024


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries whenever the accumulated HTML size reaches ``_BYTES_PER_SLICE``."""
    start = size = 0
    for end, body in enumerate(batch["html"], 1):
        size += body.as_buffer().size if body.is_valid else 0
        if size >= _BYTES_PER_SLICE or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def parse_pages(pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Replace ``html`` (string or binary) with the ``MARKUP_SCHEMA`` columns, which are null if there is no body.

    Spark cannot prune columns or push down filters through this step, so select and filter first.
    """
    markup_type = to_arrow_type(MARKUP_SCHEMA)
    encoding = "utf-8" if dict(pages.dtypes)["html"] == "string" else profile.encoding
    parser_args = profile.container_id, profile.splash_font_size, encoding

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                parsed_pages = [
                    markup.scan_page(body.as_py(), *parser_args)
                    for body in chunk["html"]
                ]
                yield chunk.append_column(
                    "markup", pa.array(parsed_pages, markup_type)
                ).drop_columns("html")

    passthrough_schema = pages.drop("html").schema
    binary_pages = pages.withColumn("html", col("html").cast("binary"))
    return binary_pages.mapInArrow(
        parse_partition, build_schema(passthrough_schema, markup=MARKUP_SCHEMA)
    ).select(*passthrough_schema.names, "markup.*")


def extract_anchors(pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Return one row per anchor in each fetch, with or without an href, numbered from 0 in document order."""
    parsed_df = parse_pages(
        pages.select("fetch_id", "html").where(col("html").isNotNull()), profile
    )
    return parsed_df.select("fetch_id", inline("anchors")).select(
        "fetch_id", "pos", "href", "text"
    )
