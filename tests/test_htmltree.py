"""Golden cases for matching, removal and value rules of the HTML extraction. Every page here
is made up for the tests; some are deliberately broken or truncated."""

from storyloom.operators import htmltree as ht
from storyloom.operators.extract import parse_article, parse_home, parse_scope


def sel(tag=None, attrs=None, kind=None):
    return {"tag": tag or None, "attrs": list((attrs or {}).items()), "value_kind": kind, "typed": tag is not None}


def article_rules(title, body, author=("span", {"class": "byline"}, "text"), page=None):
    rules = {
        "article_title": sel(*title),
        "article_author": sel(*author),
        "article_body": sel(*body),
    }
    if page:
        rules["article_page_container"] = sel(*page)
    return rules


def test_lead_anchor_is_removed_before_headlines():
    rules = {
        "first_headline_container": sel("li"),
        "first_headline": sel("a", None, "href"),
        "headline_container": sel("li"),
        "headline": sel("a", None, "href"),
    }
    html = '<li><a href="/1"></a></li><li><a href="/2"></a></li>'
    assert parse_home(html, rules) == ["/1", None, "/2"]


def test_title_removed_before_body_is_read():
    rules = article_rules(("h1", None, "text"), ("div", None, "text"))
    assert parse_article("<div><h1>T</h1>B</div>", rules) == ["T", None, "B"]


def test_same_tag_for_title_and_body_takes_next_match():
    rules = article_rules(("p", None, "text"), ("p", None, "text"))
    assert parse_article("<p>A</p><p>B</p>", rules) == ["A", None, "B"]


def test_unclosed_p_nests_the_next_p():
    doc = ht.parse("<p>A<p>B</p>")
    p = ht.find(doc, ht.Selector("p", None, "text"))
    assert ht.read_value(p, "text") == "AB"


def test_string_value():
    assert ht.take_value(ht.parse("<h1><b>T</b></h1>"), ht.Selector("h1", None, "string")) == "T"
    assert ht.take_value(ht.parse("<h1>A<b>B</b></h1>"), ht.Selector("h1", None, "string")) is None


def test_class_matches_one_token_or_whole_attribute():
    html = '<p class="x y">A</p>'
    assert ht.take_value(ht.parse(html), ht.Selector("p", {"class": "y"}, "text")) == "A"
    assert ht.take_value(ht.parse(html), ht.Selector("p", {"class": "x y"}, "text")) == "A"
    assert ht.take_value(ht.parse(html), ht.Selector("p", {"class": "y x"}, "text")) is None


def test_extra_attribute_and_attribute_value():
    html = '<meta name="author" content="Z">'
    assert ht.take_value(ht.parse(html), ht.Selector("meta", {"name": "author"}, "content")) == "Z"


def test_missing_parts_give_none():
    rules = article_rules(("h1", None, "text"), ("p", None, "text"), author=("span", None, "text"))
    assert parse_article("<h1>T</h1>", rules) == ["T", None, None]


def test_entities_decoded_and_scripts_comments_styles_skipped():
    html = '<div><script>var t="</p>";</script><!-- c --><style>p{}</style>a &amp; b&quot;</div>'
    assert ht.text_of(ht.parse(html)) == 'a & b"'


def test_stray_end_tag_ignored_and_end_tag_closes_back_to_match():
    doc = ht.parse("<div><span>a</p>b</div>c")
    div = ht.find(doc, ht.Selector("div", None, None))
    assert ht.text_of(div) == "ab"
    assert ht.text_of(doc) == "abc"


def test_void_elements_take_no_children():
    doc = ht.parse("<p><br>x<img src=a>y</p>")
    br = ht.find(doc, ht.Selector("br", None, None))
    assert br.children == []
    assert ht.text_of(doc) == "xy"


def test_search_never_returns_the_container_itself():
    doc = ht.parse("<div class=a><div class=a>inner</div></div>")
    outer = ht.find(doc, ht.Selector("div", {"class": "a"}, None))
    inner = ht.find(outer, ht.Selector("div", {"class": "a"}, None))
    assert inner is not outer and ht.text_of(inner) == "inner"


def test_scope_keeps_outermost_matches_in_order():
    html = "<section>1<section>2</section></section><p>x</p><section>3</section>"
    rules = {"article_page_container": sel("section")}
    assert parse_scope(html, rules) == (2, "123")
    assert parse_scope(html, {}) == (3, "12x3")
    assert parse_scope(html, {"article_page_container": sel("nav")}) == (0, "")


def test_container_with_missing_tag_means_whole_scope():
    rules = article_rules(("h1", None, "text"), ("p", None, "text"), page=("article", None, None))
    rules["article_title_container"] = sel(None, {"class": "ignored"})
    html = "<h1>outside</h1><article><h1>T</h1><p>B</p></article>"
    assert parse_article(html, rules) == ["T", None, "B"]


def test_container_with_empty_type_is_the_first_element_that_passes_the_tests():
    rules = article_rules(("h1", None, "text"), ("p", None, "text"))
    rules["article_title_container"] = sel("", {"class": "box"})
    html = "<h1>first</h1><div class='box'><h1>boxed</h1></div><p>B</p>"
    assert parse_article(html, rules) == ["boxed", None, "B"]
    rules["article_title_container"] = sel("")
    assert parse_article(html, rules) == [None, None, "B"]


def test_deeply_nested_unclosed_tags_do_not_recurse():
    html = "<div>" * 50_000 + "x"
    assert ht.text_of(ht.parse(html)) == "x"


def test_null_and_broken_html():
    rules = article_rules(("h1", None, "text"), ("p", None, "text"))
    assert parse_article(None, rules) == [None, None, None]
    broken = parse_article("<h1 <<>> </p></p><p>b", rules)
    assert len(broken) == 3 and all(v is None or isinstance(v, str) for v in broken)


def _read(page, scope_sel, *selectors):
    root, _ = ht.scope(ht.parse(page), ht.Selector(*scope_sel))
    return [ht.take_value(root, ht.Selector(*s)) for s in selectors]


def test_removal_carries_over_inside_a_scope():
    any_text = (None, None, "text")
    assert _read("<p>one</p><p>two</p>", ("p", None, None), any_text, any_text) == ["one", "two"]


def test_string_of_a_script_is_null():
    assert _read("<div><script>var a</script></div>", (None, None, None), ("div", None, "string")) == [None]


def test_unknown_declaration_is_a_comment():
    assert _read("<![bogus[x]]><h1>T</h1>", (None, None, None), ("h1", None, "text")) == ["T"]
