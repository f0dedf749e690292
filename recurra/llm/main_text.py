"""Extract the main text of web pages with a conditional random field over their leaf blocks.

The model (`crf`) is fitted on labelled pages: pairs of `html` and `main_text`. If no labels are available, they can be
derived from pages that use `<article>` or `<main>`. Training always includes the synthetic pages from `page_layouts`.

Edge cases: null or empty HTML and pages without main text produce an empty string. Rows are processed independently,
including duplicates and rows with a null ID or URL. Other columns are ignored. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.crf import LinearChainCRF, fit_crf
from recurra.llm.html_blocks import MAIN_CONTENT_MARKER, Block, extract_text_blocks
from recurra.llm.page_layouts import generate_synthetic_pages
from recurra.llm.tables import bounded_sample


def label_by_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Label a sample of pages with the text in their `<article>` or `<main>` elements, excluding boilerplate."""

    @F.udf("string", useArrow=True)
    def extract_marked_text(html: str) -> str:
        return "\n".join(
            block.text
            for block in extract_text_blocks(html)
            if MAIN_CONTENT_MARKER in block.features
        )

    sample = bounded_sample(
        pages.select("html").where("html IS NOT NULL"), "html", max_pages
    )
    return sample.select(F.make_valid_utf8("html").alias("html")).withColumn(
        "main_text", extract_marked_text("html")
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 200, max_page_bytes: int = 200_000
) -> LinearChainCRF:
    """Fit the model on up to `max_pages` labelled pages that have main text and do not exceed `max_page_bytes`.

    These limits apply to training only. Each line of `main_text` must match the text of one block.
    """
    sample = (
        labelled_pages.where(F.octet_length("html") <= max_page_bytes)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    examples = sorted(
        {
            (html, main_text)
            for html, main_text in sample.select("html", "main_text").collect()
            if main_text
        }
    )
    return fit_crf(
        [
            _label_blocks(html, main_text)
            for html, main_text in [*examples, *generate_synthetic_pages()]
        ]
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one block per line) and text length as `n_chars`."""

    @F.udf("string", useArrow=True)
    def predict_main_text(html: str | None) -> str:
        blocks = extract_text_blocks(html or "")
        return "\n".join(
            block.text
            for block, is_main in zip(blocks, model.decode(blocks))
            if is_main
        )

    extracted = pages.select(
        "page_id", "url", predict_main_text(F.make_valid_utf8("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _label_blocks(html: str, main_text: str) -> list[tuple[Block, bool]]:
    """Label each block by whether it is part of `main_text`.

    Lines are matched in reverse order, since a headline is more often repeated above an article than below it.
    """
    unmatched_lines = main_text.split("\n")
    labelled_blocks = []
    for block in reversed(extract_text_blocks(html)):
        is_main = unmatched_lines[-1:] == [block.text]
        labelled_blocks.append((block, is_main))
        if is_main:
            unmatched_lines.pop()
    if unmatched_lines:
        raise ValueError(
            f"A line of the main text is not a block of its page: {unmatched_lines[-1][:80]!r}"
        )
    return labelled_blocks[::-1]
