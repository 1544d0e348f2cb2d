import random

import pyarrow as pa
import pytest

from pinglake.llm import jobs
from pinglake.llm.language import UNDETERMINED, identify_languages, train_language_model
from tests.llm.corpus import sort_rows, read_stored_rows, table

WORDS_BY_LANGUAGE = {
    "de": "der und nicht schön über straße zwischen mädchen wirklich natürlich".split(),
    "en": "the and with through would which thought weather always nothing".split(),
    "fr": "les était beaucoup français aujourd'hui château peut-être où ça déjà".split(),
}


def generate_language_text(language, n_words=40):
    return " ".join(
        random.Random(n_words).choices(WORDS_BY_LANGUAGE[language], k=n_words)
    )


def pages_table(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def labelled_table(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 500))
        for language in WORDS_BY_LANGUAGE
    ]
    return train_language_model(
        labelled_table(spark, [*rows, (None, "x"), ("", "y"), ("EN", None)])
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, either_plan
):
    background_pages = [
        *(
            (
                0,
                f"https://www.journal.example/{n}",
                generate_language_text("fr", 30 + n),
            )
            for n in range(8)
        ),
        *(
            (0, f"https://de.journal.example/{n}", generate_language_text("de", 30 + n))
            for n in range(5)
        ),
        *(
            (
                0,
                f"https://{n}.example/",
                "<html lang=en>" + generate_language_text("en", n + 9),
            )
            for n in range(30)
        ),
    ]
    cases = [
        (
            "de",
            "https://www.journal.example/",
            f'<html lang="fr">{generate_language_text("de")}',
        ),
        ("de", "https://new.example/", "<HTML class=a LANG='de-AT'><p>12345"),
        ("fr", None, '<meta content="fr" http-equiv="Content-Language">'),
        ("de", "https://user@new.DE:8080/", None),
        ("de", "https://de.journal.example/", ""),
        ("fr", "https://shop.journal.example/", "<html lang=xx>文字"),
        ("en", "no url", "&#" + "9" * 5000 + ";"),
        (
            "fr",
            None,
            f"<script>{generate_language_text('en', 900)}</script><!-- the -->d&eacute;j&agrave; "
            * 400,
        ),
    ]
    rows = [(page_id, url, html) for page_id, (_, url, html) in enumerate(cases, 1)]
    predictions_df = identify_languages(
        pages_table(spark, [*background_pages, *rows]), model
    ).filter("page_id > 0")
    assert [row.language for row in sorted(predictions_df.collect())] == [
        case[0] for case in cases
    ]


def test_excludes_page_from_its_own_host_prior_and_preserves_duplicates(spark, model):
    rows = [
        (1, "https://alone.example/", "e"),
        (2, None, "e"),
        *[(None, None, None)] * 2,
    ]
    predictions_df = identify_languages(pages_table(spark, rows), model)
    with_host, without_host, *null_rows = predictions_df.sort(
        "text_language", ascending=False
    ).collect()
    assert 1 / 3 < with_host.confidence == pytest.approx(without_host.confidence)
    assert [(row.page_id, row.text_language, row.host) for row in null_rows] == [
        (None,) * 3
    ] * 2


def test_empty_tables(spark, model):
    assert identify_languages(pages_table(spark, []), model).collect() == []
    empty_model = train_language_model(labelled_table(spark, []))
    predictions_df = identify_languages(
        pages_table(spark, [(1, "https://a.de/", "text")]), empty_model
    )
    assert sort_rows(predictions_df["language", "confidence"].collect()) == [
        (UNDETERMINED, 1.0)
    ]


def test_job_predictions_match_held_out_language_in_url_path(spark, medium_fleet):
    urls = read_stored_rows(medium_fleet, "pages", "page_id", "url")
    labels = {page_id: url.split("/")[3] for page_id, url in urls}
    predictions = jobs.page_languages(spark, medium_fleet).collect()
    assert len(predictions) == len(labels)
    n_correct = sum(row.language == labels[row.page_id] for row in predictions)
    assert n_correct >= sum(
        row.text_language == labels[row.page_id] for row in predictions
    )
    assert n_correct >= 0.97 * len(labels)
