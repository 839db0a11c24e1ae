"""Main text of pages with unusual or broken markup, all made up for the tests."""

from __future__ import annotations

import time

import pytest

from replyclock.llm import main_text

TEXT = "This is a long paragraph of the article, with so many words in it that nobody takes it for a link. " * 2
ARTICLE = f"<h1>Its title</h1><p>{TEXT}</p><p>{TEXT}</p>"
WANTED = "\n".join(["Its title", TEXT.strip(), TEXT.strip()])


@pytest.fixture(scope="module")
def tree():
    return main_text.block_tree()


@pytest.mark.parametrize("page", [
    f"<body><form id=all><header><a href=x>Home</a></header><div>{ARTICLE}</div><footer>Imprint</footer></form></body>",
    f"<body><form id=all><nav><a href=x>Home</a></nav><article>{ARTICLE}</article></form></body>",
    f"<body><nav><a href=a>Home</a> <a href=b>About</a><article>{ARTICLE}</article></body>",
    f"<body><header>Our site</header><article><header><h1>Its title</h1></header>{ARTICLE.split('</h1>')[1]}</article></body>",
    f"<body><form>Search here <input></form><article>{ARTICLE}</article><aside><p>{TEXT}</p></aside></body>",
    f"<body><article>{ARTICLE}</article><div class='comments'><article><p>{TEXT}</p></article></div></body>",
    f"<div title='a > b'><article>{ARTICLE}</article></div><script>if (a < b) {{ '<p>{TEXT}</p>' }}</script>",
])
def test_the_article_is_kept_whole(tree, page):
    assert main_text.main_text(page, tree) == WANTED


@pytest.mark.parametrize("part", ["<b><i>x ", "<i class=a>x ", "<nav>x<p>", "<p class=\"x> text ", "<a '>' ", "<svg>", "<!-- ", "< <", "<script>",
                                  "<div class=ad>", "</p>x", "&amp;<br>"])
def test_a_broken_page_takes_time_in_proportion(tree, part):
    def seconds(size):
        begin = time.process_time()
        main_text.main_text(part * (size // len(part)) + "x", tree)
        return time.process_time() - begin

    seconds(1000)
    assert seconds(1_000_000) < 5  # a quadratic reading takes minutes
