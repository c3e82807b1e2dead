"""Tests for language identification. All texts and pages are synthetic."""

import pytest

from tests.llm.support import (
    assert_ignores_extra_columns,
    collect_by_id,
    create_docs_df,
)
from wardlight.llm import markup
from wardlight.llm.language import LanguageIdentifier, TextModel

SCHEMA = "doc_id bigint, text string, says string, site string"
SAMPLES = {
    "en": "the weather through the night was rather rough with showers near the hotel",
    "de": "das wetter ist heute schön und die züge fahren pünktlich zum kleinen hotel",
    "fr": "le château est très beau et les oiseaux chantent toujours près du vieil hotel",
}
SHARED_WORD = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((text, lang) for lang, text in SAMPLES.items()),
        (None, "en"),
        ("zzz", None),
    ]
    return TextModel.fit(create_docs_df(spark, rows, "text string, lang string"))


def identify(spark, model, rows):
    docs = create_docs_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    rows_by_id = collect_by_id(
        LanguageIdentifier(model).identify(docs, declared="says", host="site")
    )
    return [rows_by_id[doc_id] for doc_id in range(len(rows))]


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    cases = {
        (SHARED_WORD, "FR-ca", "new.com"): "fr",
        (SHARED_WORD, None, "new.at"): "de",
        (SHARED_WORD, None, "www.wetter.com"): "de",
        (SHARED_WORD, "xx", "unseen.wetter.com"): "de",
        (SHARED_WORD, None, "fr.wetter.com"): "fr",
        (SHARED_WORD, None, "unseen.paris"): "fr",
        (SAMPLES["en"], "de", "www.wetter.de"): "en",
    }
    hosts = {
        "www.wetter.com": ("de", 60),
        "fr.wetter.com": ("fr", 10),
        "news.com": ("en", 70),
        "a.paris": ("fr", 50),
    }
    corpus = [
        (SAMPLES[lang], None, host)
        for host, (lang, num_pages) in hosts.items()
        for _ in range(num_pages)
    ]
    results = identify(spark, model, [*cases, *corpus])
    assert [row.language for row in results[: len(cases)]] == list(cases.values())
    assert results[2].confidence > results[3].confidence and all(
        row.kept for row in results[len(cases) :]
    )


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    (row,) = identify(spark, model, [(SHARED_WORD, "de", "only.com")])
    assert row.confidence == pytest.approx(30 / 32, abs=0.04)


def test_rejects_texts_without_a_known_language(spark, model):
    texts = [
        None,
        "",
        "12 + 34 !?",
        "это совсем другой язык",
        "qxzj vkqp jjxq wqzv",
        f"{SAMPLES['fr']} " * 20_000,
    ]
    results = identify(spark, model, [(text, "en", None) for text in texts])
    assert [(row.language, row.kept) for row in results] == [("und", False)] * 5 + [
        ("fr", True)
    ]
    assert [row.confidence for row in results[:3]] == [0, 0, 0]


def test_filter_keeps_accepted_languages_with_reloaded_model(spark, model, out):
    model.save(spark, out)
    rows = [(None, SAMPLES["de"]), (None, SAMPLES["de"]), (1, SAMPLES["en"])]
    assert (
        LanguageIdentifier(TextModel.load(spark, out), ["de"])
        .filter(create_docs_df(spark, rows))
        .collect()
        == rows[:2]
    )


def test_handles_ties_empty_input_and_extra_columns(spark, model):
    tied_df = create_docs_df(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    assert LanguageIdentifier(TextModel.fit(tied_df)).identify(tied_df).select(
        "language", "kept"
    ).first() == ("a", False)
    assert (
        LanguageIdentifier(TextModel.fit(tied_df.limit(0))).filter(tied_df).collect()
        == []
    )
    assert LanguageIdentifier(model).identify(create_docs_df(spark, [])).collect() == []
    assert_ignores_extra_columns(
        create_docs_df(spark, [(1, SAMPLES["en"])]), LanguageIdentifier(model).identify
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    pages = [
        (
            "<HTML class=x LANG='de-AT'><script>a='</p>'</script><!-- <b> -->Tag&amp;1 < 2</html>",
            "HTTP://u@A.de.:8/x",
        ),
        (
            '<html><meta content="fr" http-equiv="Content-Language"><p lang="es">Oui<style>p{',
            "b.example?q=c@d",
        ),
        ("<html lang=''>", ""),
        (None, None),
    ]
    columns = (
        markup.visible_text("html"),
        markup.declared_language("html"),
        markup.extract_host("url"),
    )
    results = (
        spark.createDataFrame(pages, "html string, url string")
        .select(*columns)
        .collect()
    )
    assert [(text and text.split(), *rest) for text, *rest in results] == [
        (["Tag", "1", "<", "2"], "de", "a.de"),
        (["Oui"], "fr", "b.example"),
        ([], None, None),
        (None, None, None),
    ]
