"""Main text of web pages, with the template of each host deduced and taken out.

Pages of one host are made from a template.  Its parts show in how often each
token occurs in each page: a constant text of the template occurs exactly as
often as the element that holds it, in every page.  Tokens here are elements,
named by their path from the root, and texts inside them; the path nests a text
under its element.  A text whose occurrences over the pages of a host equal those
of its element belongs to the template.  What remains fills the template's slots.
A constant heading between two of these, such as "Summary", belongs to the article.

Occurrences are compared by a combined hash over pages, a plain aggregate.  So
the pages of a host never meet in one task, however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.html_blocks import is_heading, text_blocks
from playtrail.llm.storage import stored
from playtrail.llm.url_filters import host_of
from playtrail.tables import read_table

# Pages that must share an element and its text before the text counts as template.
MIN_PAGES = 10
PAGE = 0  # stands for the element that holds a whole page

TOKENS = pa.list_(pa.struct([("element", pa.int64()), ("text", pa.int64()), ("times", pa.int32())]))


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "replace")) - (1 << 63)


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id, url, texts, keys, headings, tokens``: the text blocks of each page and what the template search needs.

    ``keys`` name each block's text in its element, ``headings`` tell which blocks are headings.  ``tokens`` count each
    element (``text`` is NULL) and each text in it.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys, headings, tokens = [], [], [], []
            for html in batch.column(2):
                blocks = text_blocks(html.as_py())
                names = [(_hash(path), _hash(path, text)) for path, text in blocks]
                counts = Counter(names) + Counter((element, None) for element, _ in names)
                if names:
                    counts.update({(PAGE, None): 1, (PAGE, _hash(*(text for _, text in blocks))): 1})
                texts.append([text for _, text in blocks])
                keys.append([key for _, key in names])
                headings.append([is_heading(path) for path, _ in blocks])
                tokens.append([{"element": e, "text": t, "times": n} for (e, t), n in counts.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.list_(pa.string())),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(headings, pa.list_(pa.bool_())), pa.array(tokens, TOKENS)],
                ["page_id", "url", "texts", "keys", "headings", "tokens"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {id_type}, url string, texts array<string>, keys array<bigint>, "
             "headings array<boolean>, tokens array<struct<element: bigint, text: bigint, times: int>>")


def template_texts(blocks: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, template``: the keys of the constant texts of each host that has any.

    A host whose pages all have the same text shows no template.
    """
    mark = F.xxhash64("page", "token.times")
    # Sums, unlike exclusive ors, do not cancel out when a page is repeated; halves of the hash keep them from overflowing.
    vector = F.struct(F.sum(F.shiftrightunsigned(mark, 33)), F.sum(mark.bitwiseAND(F.lit(0x7FFFFFFF))))
    occurrences = (blocks.select(host_of(F.col("url")).alias("host"), F.xxhash64("page_id", "url").alias("page"),
                                 F.explode("tokens").alias("token"))
                   .groupBy("host", "token.element", "token.text")
                   .agg(vector.alias("vector"), F.count("*").alias("n_pages"))
                   .where(F.col("n_pages") >= min_pages))
    elements = occurrences.where("text IS NULL").drop("text")
    return (occurrences.where("text IS NOT NULL")
            .join(elements, ["host", "element", "vector", "n_pages"])
            .groupBy("host").agg(F.collect_set("text").alias("template"), F.max(F.col("element") == PAGE).alias("copies"))
            .where("NOT copies").select("host", "template"))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page (``page_id, url, html``).

    Returns ``page_id, url, text, n_chars``, one row per input row.  Blocks are
    joined in page order by a line break.  NULL, empty and textless pages give
    an empty text.  A page that consists of template texts alone, such as one
    of many copies of a single article, keeps them.  Pages without a host share
    one template.  Other columns are ignored.
    """
    blocks = stored(page_blocks(pages), "page-blocks")
    # Stored first, so that Spark knows its size and need not shuffle the texts for a small table.
    templates = stored(template_texts(blocks, min_pages), "page-templates")
    keyed = blocks.select("page_id", "url", F.arrays_zip("texts", "keys", "headings").alias("blocks"),
                          host_of(F.col("url")).alias("host"))

    def varies(place: Column) -> Column:
        """Whether there is a block at the place that is no template text."""
        return F.coalesce(~F.array_contains("template", F.get("blocks", place)["keys"]), F.lit(False))

    kept = F.filter("blocks", lambda b, i: varies(i) | b["headings"] & varies(i - 1) & varies(i + 1))
    chosen = F.when(F.col("template").isNotNull() & (F.size(kept) > 0), kept).otherwise(F.col("blocks"))
    text = F.array_join(F.transform(chosen, lambda b: b["texts"]), "\n")
    return keyed.join(templates, "host", "left").select("page_id", "url", text.alias("text")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
