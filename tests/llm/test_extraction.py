"""Tests for main text extraction. All pages, malformed markup and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartilha.llm.extraction import extract_main_text
from cartilha.llm.markup import parse_page
from cartilha.llm.templates import Template, find_valid_classes
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import make_prose
from tests.support import assert_same_rows, collect_rows


def main_texts(*pages):
    return list(Template(list(map(parse_page, pages))).main_texts())


def article(seed):
    return f"{make_prose(-seed, 4)}\n{make_prose(seed, 50 + 20 * (seed % 3))}"


def unnamed_layout(seed, text=None):
    """Build a page with no semantic containers, classes or ids to identify its main content."""
    title, *paragraphs = (text or article(seed)).split("\n")
    comments = "".join(
        f"<div><p>{make_prose(seed * 9 + n, 70)}</p><p>Reply</p></div>"
        for n in range(seed % 4)
    )
    return (
        f"<div>The Daily Kalo</div><div><div>{make_prose(seed + 500, 8)}</div>"
        f"<div><h1>{title}</h1><p>{'</p><p>'.join(paragraphs)}</p>"
        f"<div>Tell a friend</div><div>{comments}</div></div>"
        f"</div><div>Printed at {seed} o'clock</div>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&#233;&lt;p&gt;<p>e<br>f</p>g",
            "a bc d é<p>\ne\nf\ng",
        ),
        (
            '<title>t</title><style>p</style><script>"</p>"</script><!--<p>--><P title="a>b">1 < 2</P>',
            "1 < 2",
        ),
        (
            "<nav>menu</nav><div class='top-ad'>buy</div><p>text</p><form>ask</form><footer>end</footer>",
            "text",
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>title</h1>by me</header><p>x</article>",
            "title\nx",
        ),
        (
            "<article><p>a<button>go <i>now</i></button> b<aside>c</aside><ul><li>d<li>e</ul></article>",
            "a b\nd\ne",
        ),
        (
            "<article><p>text</p><div id=comments><article><p>a long comment</p></article></div></article>",
            "text",
        ),
        (
            "<form><div class='has-sidebar'><main><p>a</p><p hidden>b</p></main></div></form>",
            "a",
        ),
        (
            "<div><section><p>the longer part</p></section><section><p>end</p></section></div>",
            "the longer part\nend",
        ),
        ("<p>kept</p></div></div><script>never closed", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_single_page_extraction_uses_markup(html, text):
    assert main_texts(html) == [text]


def test_character_references_of_any_length_are_decoded():
    page = f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#{'0' * 5000}; &#000128512;"
    assert main_texts(page) == ["\ufffd é \ufffd 😀"]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "< > </ <p> </p> <div> </div> <li> <a <!-- <svg> <main> =' x &".split()
            )
        ),
        max_size=6,
    )
)
def test_handles_arbitrary_markup(pages):
    assert len(main_texts(*map("".join, pages))) == len(pages)


def test_only_frequent_ordered_and_nested_classes_are_valid():
    pages = ["AB", "AxyB", "AxyxyBpq", "AxyBqpr", "AxysBpqt", "AsBpqt", "AsBt", "AsBt"]
    assert [
        "".join(token_class.tokens) for token_class in find_valid_classes(pages)
    ] == ["AB", "xy"]


def test_template_identifies_article_without_semantic_markup():
    seeds = range(1, 13)
    assert main_texts(*map(unnamed_layout, seeds)) == list(map(article, seeds))
    assert main_texts(unnamed_layout(4)) != [article(4)]


def test_line_shared_by_many_articles_is_not_boilerplate():
    texts = [
        article(seed) + "\nA line that is often quoted." * (seed % 3 > 0)
        for seed in range(1, 19)
    ]
    assert (
        main_texts(*(unnamed_layout(4 * seed, text) for seed, text in enumerate(texts)))
        == texts
    )


def test_article_duplicated_on_every_page_is_preserved():
    text = f"{article(1)}\n{make_prose(2, 200)}"
    assert all(
        text in extracted
        for extracted in main_texts(
            *(unnamed_layout(4 * seed, text) for seed in range(8))
        )
    )


def test_duplicated_article_with_distinct_markup_is_not_boilerplate():
    duplicates = [
        unnamed_layout(4 * seed, f"{article(1)}<blockquote>Quoted") for seed in range(6)
    ]
    extracted = main_texts(
        *duplicates, *(unnamed_layout(4 * seed) for seed in range(6))
    )
    assert all(article(1) in text for text in extracted[:6])


def test_article_element_takes_precedence_over_longer_block():
    page = f"<div><p>{make_prose(1)}</div><div><article><div><h1>title</h1></div><p>short</article></div>"
    assert main_texts(page) == ["title\nshort"]


def test_preserves_all_rows_with_skewed_or_missing_hosts(spark):
    rows = [
        (n, f"https://user@Kalo.example:{n}/{n}", unnamed_layout(n), article(n))
        for n in range(1, 200)
    ]
    long_text = make_prose(1, 100_000)
    rows += [
        (0, "kalo.example/0", unnamed_layout(0, long_text), long_text),
        *[rows[0]] * 100,
    ]
    rows += [(500, None, "<p>é😀", "é😀"), (501, "::", None, ""), (None, "", "", "")]
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    )
    extracted = extract_main_text(pages.withColumn("host", lit("x")), cohort_pages=50)
    assert_same_rows(
        collect_rows(extracted),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )
    assert collect_rows(extract_main_text(pages.limit(0))) == []


def test_template_is_applied_when_duplicate_rows_exceed_cohort_size(spark):
    rows = [
        (n, f"kalo.example/{n}", unnamed_layout(n)) for n in [*range(1, 13), *[4] * 600]
    ]
    extracted = extract_main_text(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    assert_same_rows(
        collect_rows(extracted, "page_id", "text"),
        [(n, article(n)) for n, _, _ in rows],
    )


def test_template_is_applied_when_pages_exceed_cohort_char_limit(spark):
    rows = [(n, f"kalo.example/{n}", unnamed_layout(n)) for n in range(4, 104, 4)]
    pages = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    extracted = extract_main_text(pages, cohort_chars=100)
    assert_same_rows(
        collect_rows(extracted, "page_id", "text"),
        [(n, article(n)) for n, _, _ in rows],
    )
