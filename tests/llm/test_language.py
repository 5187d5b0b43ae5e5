"""Tests for language identification from page text, relying on markup and URL when text is sparse."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.language import fit_text_model, identify_languages
from tests.compare import collect_rows
from tests.llm.corpus import prose, collect_sorted_tuples

LABELLED_TEXT_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Three synthetic languages with partly overlapping syllables.
SYLLABLES = {
    "de": "sch ung ein ber keit en an".split(),
    "en": "th ing wh ly ould en an".split(),
    "fr": "eau oi qué ment aux en an".split(),
}


def generate_language_text(lang, seed, words=40):
    return prose(f"{lang}{seed}", words, SYLLABLES[lang])


def page(lang, seed, declared=None, words=40):
    return f'<html lang="{declared or lang}"><p>{generate_language_text(lang, seed, words)}</p></html>'


@pytest.fixture(scope="module")
def model(stored):
    rows = [
        (generate_language_text(lang, -n, 300), lang)
        for lang in SYLLABLES
        for n in range(1, 9)
    ]
    return fit_text_model(
        stored([*rows, (None, "en"), ("", "EN"), ("x", None)], LABELLED_TEXT_SCHEMA)
    )


def test_identifies_language_from_text_markup_or_url(stored, model):
    hosts = {"de": "www.haus.com", "en": "news.house.com", "fr": "maison.co.uk"}
    crawl = [
        (0, f"https://{hosts[lang]}/{n}", page(lang, n))
        for lang in hosts
        for n in range(30)
    ]
    hidden_html = f"<script>'</p>{generate_language_text('en', 0, 500)}'</script><nav>{generate_language_text('en', 1, 500)}</nav>"
    cases = [
        ("de", "https://news.house.com/wrong", page("de", 99, declared="fr")),
        (
            "de",
            "https://elsewhere.net",
            hidden_html + generate_language_text("de", 98, 10),
        ),
        (
            "fr",
            "https://elsewhere.net/long",
            page("fr", 97, words=50_000) + "<" * 50_000,
        ),
        ("fr", "https://unknown.org", "<html xml:lang='FR-ca'>12345</html>"),
        (
            "de",
            "https://unknown.org",
            '<meta content="de" http-equiv="Content-Language">',
        ),
        ("de", "HTTP://user@WWW.haus.com:8080/?x", None),
        ("fr", "https://shop.maison.co.uk", ""),
        ("en", "shop.house.com/cart", "<!-- never closed"),
        ("fr", "https://never-seen.fr", None),
        ("en", None, page("en", 96)),
    ]
    case_rows = [(n, url, html) for n, (_, url, html) in enumerate(cases, 1)]
    pages = stored([*crawl, *case_rows, case_rows[0], (None, None, None)], PAGE_SCHEMA)
    rows = collect_rows(identify_languages(pages, model))
    assert len(rows) == len(crawl) + len(case_rows) + 2
    assert all(
        row["lang"] == row["declared_lang"] for row in rows if row["page_id"] == 0
    )
    rows_by_id = {row["page_id"]: row for row in rows}
    assert [rows_by_id[n]["lang"] for n, _, _ in case_rows] == [
        lang for lang, _, _ in cases
    ]
    per_signal_langs = [
        rows_by_id[1][name] for name in ("text_lang", "declared_lang", "host_lang")
    ]
    assert per_signal_langs == ["de", "fr", "en"]
    assert rows_by_id[None]["confidence"] < 0.9 < rows_by_id[1]["confidence"]


def test_stripping_hidden_elements_preserves_surrounding_text(stored, model):
    # The markup is synthetic, and some of it is deliberately malformed.
    templates = [
        "<nav-bar>the</nav-bar>{text}",
        "<script-box>{text}</script-box><script>{noise}</script>",
        "<svg><style/></svg>{text}",
        '<svg><style id="a" /></svg>{text}<style>{noise}</style>',
        "<nav/>{text}<nav>{noise}</nav>",
        "<div><nav>the</div>{text}",
        "<div><aside>the</div>{text}<aside>{noise}</aside>",
        "<footer>" * 50_000 + "{text}",
        "<aside>{noise}<aside>{noise}</aside>{noise}</aside>{text}",
        "<FOOTER\nid=a><nav>{noise}</footer >{text}</nav>",
        "<nav><!-- </nav> -->{noise}</nav>{text}<script>{noise}",
    ]
    substitutions = {
        "text": generate_language_text("de", 0),
        "noise": generate_language_text("en", 0, 500),
    }
    pages = stored(
        [
            (n, None, template.format(**substitutions))
            for n, template in enumerate(templates)
        ],
        PAGE_SCHEMA,
    )
    actual = dict(
        collect_sorted_tuples(identify_languages(pages, model), "page_id", "text_lang")
    )
    assert actual == dict.fromkeys(range(len(templates)), "de")


def test_host_prior_uses_hierarchical_smoothing(stored, model):
    german = [(n, "http://a.site.com", page("de", n, words=200)) for n in range(6)]
    french = [(n, "http://b.site.com", page("fr", n, words=200)) for n in range(6, 9)]
    pages = stored([*german, *french, (9, "http://b.site.com", None)], PAGE_SCHEMA)
    prior = np.array([7, 1, 4, 1]) / 13
    for counts in ([6, 0, 3, 0], [6, 0, 3, 0], [0, 0, 3, 0]):
        prior = (counts + 10 * prior) / (sum(counts) + 10)
    ((lang, confidence),) = collect_sorted_tuples(
        identify_languages(pages, model).filter("page_id = 9"), "lang", "confidence"
    )
    assert (lang, confidence) == (
        model.languages[prior.argmax()],
        pytest.approx(prior.max()),
    )


def test_unseen_language_falls_back_to_declaration_tld_or_undetermined(stored, model):
    russian = prose(0, 40, "при вет мир сло во да".split())
    entity_encoded_text = "".join(
        f"&#{ord(character)};" for character in generate_language_text("fr", 0)
    )
    cases = [
        ("ru", "http://a.de", f'<html lang="ru">{russian}'),
        ("ru", "http://b.ru", f'<html lang="en">{russian}'),
        ("und", "http://c.com", russian),
        ("zh", "http://d.cn", "这是一个为测试编造的句子"),
        ("de", "http://e.ru", page("de", 0, declared="ru")),
        ("fr", "http://f.de", entity_encoded_text),
    ]
    pages = stored(
        [(n, url, html) for n, (_, url, html) in enumerate(cases)], PAGE_SCHEMA
    )
    actual = collect_sorted_tuples(identify_languages(pages, model), "page_id", "lang")
    assert actual == [(n, lang) for n, (lang, _, _) in enumerate(cases)]


def test_posteriors_match_per_page_bayes_reference(stored, model):
    rng = random.Random(0)
    host_languages = {"a.x.de": "de", "b.x.de": "fr", "y.de": "de", "z.com": "en"}
    crawl = []
    for page_id in range(200):
        host = rng.choice(list(host_languages))
        lang = rng.choice([host_languages[host]] * 5 + list(SYLLABLES))
        text = rng.choice(
            [
                "",
                "en",
                "anen",
                generate_language_text(lang, page_id, 3),
                generate_language_text(lang, page_id, 9),
            ]
        )
        crawl.append((host.split("."), rng.choice([lang, lang, "en", ""]), text))
    text_probs = np.exp(model.log_likelihoods(pa.array([text for *_, text in crawl])))
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    soft_counts = text_probs * [[bool(text)] for *_, text in crawl]
    global_prior = (soft_counts.sum(axis=0) + 1) / (soft_counts.sum() + 4)

    def bias_prior_toward(language):
        weights = 0.3 * global_prior + 0.7 * (np.array(model.languages) == language)
        return weights / weights.sum()

    def smooth_prior(page_id, parent_prior, in_group):
        counts = sum(
            soft_counts[n]
            for n, other in enumerate(crawl)
            if n != page_id and in_group(*other[:2])
        )
        return (counts + 10 * parent_prior) / (counts.sum() + 10)

    expected = []
    for page_id, (host, declared, _) in enumerate(crawl):
        prior = bias_prior_toward(host[-1])
        for depth in (1, 2, 3):
            prior = smooth_prior(
                page_id,
                prior,
                lambda other_host, _: other_host[-depth:] == host[-depth:],
            )
        markup_probs = smooth_prior(
            page_id,
            bias_prior_toward(declared),
            lambda _, other_declared: other_declared == declared,
        )
        posterior = prior * markup_probs / global_prior * text_probs[page_id]
        confidence = pytest.approx(posterior.max() / posterior.sum())
        expected.append((page_id, model.languages[posterior.argmax()], confidence))
    rows = [
        (n, ".".join(h), f'<html lang="{d}">{text}')
        for n, (h, d, text) in enumerate(crawl)
    ]
    actual = (
        identify_languages(stored(rows, PAGE_SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    assert [row[:3] for row in actual] == expected
    assert sum(row.text_lang not in (None, row.lang) for row in actual) > 20


def test_language_ties_break_alphabetically(stored, model):
    result = identify_languages(stored([(1, None, None)], PAGE_SCHEMA, files=1), model)
    assert collect_sorted_tuples(result, "lang", "confidence") == [("de", 0.25)]


def test_empty_input_empty_model_and_language_limit(stored, model):
    assert identify_languages(stored([], PAGE_SCHEMA, files=1), model).isEmpty()
    empty_model = fit_text_model(stored([], LABELLED_TEXT_SCHEMA, files=1))
    result = identify_languages(
        stored([(1, "a.de", "hi"), (2, "a.com", "hi")], PAGE_SCHEMA), empty_model
    )
    assert collect_sorted_tuples(result, "lang") == [("de",), ("und",)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_text_model(
            stored([("a", "de"), ("b", "en")], LABELLED_TEXT_SCHEMA), max_languages=1
        )
