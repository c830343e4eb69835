"""Language identification tests. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, expr

from martforge.llm import queries
from martforge.llm.corpus import read_table
from martforge.llm.language_id import (
    LanguageIdentifier,
    extract_document_signals,
    extract_page_signals,
)
from martforge.llm.trigrams import TrigramModel
from martforge.session import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    document,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_records

# A word shared by all the synthetic languages.
AMBIGUOUS_TEXT = "ok"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (f"{prose(n, lang=lang)} {AMBIGUOUS_TEXT}", lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    return TrigramModel.learn(documents(spark, [document(0, *pair) for pair in texts]))


def page(host: str, text: str, declared_lang: str = "") -> tuple[str, str]:
    noise = f"<script>{prose(0, 300)}</script><!-- {prose(1, 300)} -->"
    return (
        f"https://{host}/a",
        f'<html lang="{declared_lang}">{noise}<p class="thing">{text}</p></html>',
    )


def identify(spark, model, target_pages, background_pages=()) -> list[str | None]:
    """Return the predicted language of each target page, or None if it is rejected."""
    rows = [(n, *record) for n, record in enumerate([*target_pages, *background_pages])]
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    predictions = (
        LanguageIdentifier(model)
        .identify(extract_page_signals(pages, col("page_id")))
        .collect()
    )
    return [
        row.language if row.accepted else None
        for row in sorted(predictions)[: len(target_pages)]
    ]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    identifier = LanguageIdentifier(TrigramModel.learn(docs.filter("doc_id % 3 = 0")))
    predictions = identifier.identify(
        extract_document_signals(docs.filter("doc_id % 3 > 0"), col("lang"))
    )
    assert (
        predictions.agg(avg(expr("int(accepted AND language = key)"))).first()[0] > 0.99
    )


def test_job_classifies_every_document_and_page(spark, small_dir):
    expected = [
        (record["doc_id"], None, True)
        for record in read_records(small_dir, "documents")
    ]
    expected += [
        (None, record["page_id"], True) for record in read_records(small_dir, "pages")
    ]
    assert to_multiset(
        queries.languages(spark, small_dir), "doc_id", "page_id", "kept"
    ) == to_multiset(expected)


def test_each_metadata_signal_resolves_ambiguous_text(spark, model, unshared):
    background_pages = [
        page(f"a.{x}.org", prose(n, lang=x), x) for x in SYLLABLES for n in range(40)
    ]
    cases = {
        page("nothing.org", AMBIGUOUS_TEXT): None,
        page("markup.org", AMBIGUOUS_TEXT, "FR-ca"): "fr",
        page("suffix.de:8080", AMBIGUOUS_TEXT): "de",
        page("a.fr.org", AMBIGUOUS_TEXT): "fr",
        page("sibling.de.org", AMBIGUOUS_TEXT): "de",
        page("a.de.org", prose(99), "de"): "en",
        page("a.de.org", "совсем другой язык", "de"): None,
        page("a.de.org", "12 + 34", "de"): None,
        (None, None): None,
    }
    assert identify(spark, model, list(cases), background_pages) == list(cases.values())


def test_ignores_lang_attribute_shared_by_all_pages(spark, model):
    background_pages = [
        page(f"{x}.org", prose(n, lang=x), "en") for x in SYLLABLES for n in range(100)
    ]
    assert identify(
        spark, model, [page("new.org", AMBIGUOUS_TEXT, "en")], background_pages
    ) == [None]


def test_filters_edge_case_rows_without_modifying_them(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    accepted_df = LanguageIdentifier(model, wanted=["en", "fr"]).keep_accepted(docs)
    assert accepted_df.columns == docs.columns and to_multiset(
        accepted_df
    ) <= to_multiset(docs)
    expected_ids = [1, 1, 2, 6, 7, 10, None, None, None, -(2**63), 2**63 - 1]
    assert to_multiset(accepted_df, "doc_id") == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )


def test_accepts_all_documents_when_training_data_has_no_labels(spark):
    docs = documents(spark, [document(1, prose(1), None), document(2, None, "")])
    assert to_multiset(
        LanguageIdentifier(TrigramModel.learn(docs)).keep_accepted(docs)
    ) == to_multiset(docs)
