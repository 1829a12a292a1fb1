import random

import numpy as np
import pytest

from loadsift.llm import language
from loadsift.llm.language import (
    LanguageIdModel,
    codewords,
    fit_language_id_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 60, n), lang)
        for lang in SYLLABLES
        for n in range(300 if lang == "aa" else 15)
    ]
    rows += [
        (None, "aa"),
        ("123", "digits"),
        (generate_text("bb", 9, 0), None),
        (generate_text("cc", 9, 0), "und"),
    ]
    train_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA
    )
    return fit_language_id_model(
        with_conflicting_columns(train_df, "label", "id", "bucket"),
        rows_per_language=50,
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 6), (64, 34), (200, 20)]
)
def test_codewords_have_min_hamming_distance_and_no_constant_bits(languages, distance):
    codebook = codewords(languages)
    assert (
        min(
            (codeword != other).sum()
            for n, codeword in enumerate(codebook)
            for other in codebook[:n]
        )
        >= distance
    )
    assert (abs(codebook.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors():
    codebook = codewords(4)
    model = LanguageIdModel(
        tuple("abcd"), codebook, np.zeros(0), np.ones(codebook.shape)
    )
    for lang, codeword in zip("abcd", codebook):
        for flip_mask in 1 - 2 * np.eye(7):
            assert model.decode(codeword * flip_mask)[0] == lang


def test_decode_downweights_unreliable_bits_per_language():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([1.0, -1.2])
    assert (
        LanguageIdModel(("a", "b"), codebook, np.zeros(0), np.full((2, 2), 0.5)).decode(
            margins
        )[0]
        == "b"
    )
    assert (
        LanguageIdModel(
            ("a", "b"), codebook, np.zeros(0), np.array([[0.9, 0.1], [0.5, 0.5]])
        ).decode(margins)[0]
        == "a"
    )


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(25)]
    texts = [
        generate_text(lang, 6, f"unseen {n}").upper() for n, lang in enumerate(expected)
    ]
    predictions = collect_sorted(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in predictions] == expected
    assert all(0.3 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_identifies_many_languages_with_hadamard_code(spark):
    def make_text(lang: int, seed: int) -> str:
        syllables = [
            "".join(random.Random(f"{lang} {n}").choices("aeioubdfgklmnprst", k=3))
            for n in range(12)
        ]
        return " ".join(random.Random(seed).choices(syllables, k=40))

    rows = [(n, make_text(n % 15, n), f"l{n % 15}") for n in range(150)]
    model = fit_language_id_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions = identify_languages(
        create_documents_df(spark, [make_text(lang, 1000) for lang in range(15)]), model
    )
    assert [row.lang_pred for row in collect_sorted(predictions)] == [
        f"l{lang}" for lang in range(15)
    ]


def test_distinguishes_closely_related_languages(spark):
    rng, syllables_by_lang = random.Random(1), []
    pool = [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 3)))
        for _ in range(150)
    ]
    for _ in range(4):
        family_syllables = rng.sample(pool, 30)
        syllables_by_lang += [
            family_syllables[:24] + rng.sample(pool, 6) for _ in range(3)
        ]

    def make_text(lang: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables_by_lang[lang], k=rng.randint(1, 3)))
            for _ in range(100)
        )

    df = spark.createDataFrame(
        [(n, make_text(n % 12), f"l{n % 12}") for n in range(900)], LABELLED_SCHEMA
    )
    predictions = identify_languages(
        df.filter("doc_id >= 600"), fit_language_id_model(df.filter("doc_id < 600"))
    )
    assert predictions.filter("lang = lang_pred").count() >= 0.98 * 300


def test_unknown_scripts_and_evenly_mixed_texts_are_ambiguous(spark, model):
    mixed_texts = [
        f"{generate_text('bb', num_words, 1)} {generate_text('cc', 400 - num_words, 1)}"
        for num_words in range(0, 401, 5)
    ]
    unknown_script_row, *predictions = collect_sorted(
        identify_languages(
            create_documents_df(spark, ["这是另一种文字", *mixed_texts]), model
        )
    )
    assert unknown_script_row.ambiguous
    ambiguous_rows = [row for row in predictions if row.ambiguous]
    assert ambiguous_rows and all(
        25 < row.doc_id < 55 and {row.lang_pred, row.runner_up} == {"bb", "cc"}
        for row in ambiguous_rows
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text('aa', 20_000, 1)} {generate_text('bb', 200_000, 1)}"
    assert (
        identify_languages(create_documents_df(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_chunked_margins_match_unchunked_margins(model, monkeypatch):
    texts = [generate_text("cc", 50, 1).replace(" ", " 12, ")]
    expected = model.margins(texts)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 3)
    assert model.margins(texts) == pytest.approx(expected, rel=1e-4)


def test_handles_non_alphabetic_texts_duplicate_rows_and_conflicting_columns(
    spark, model
):
    df = with_conflicting_columns(
        create_documents_df(spark, [None, "", " 12 € ٣ _", generate_text("dd", 5, 1)]),
        "Score",
        "lang_pred",
    )
    predictions = identify_languages(df.union(df), model)
    assert predictions.columns == [
        "doc_id",
        "text",
        "odd.name",
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    ]
    predictions = collect_sorted(predictions)
    assert predictions[::2] == predictions[1::2]
    assert [(row.lang_pred, row.score > 0) for row in predictions[::2]] == [
        ("und", False)
    ] * 3 + [("dd", True)]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ("und", 0.0)),
        ([(None, "kalo", "aa")], ("aa", 1.0)),
        ([(1, "kalo", "zz"), (2, "kalo", "yy")], ("yy", 0.0)),
    ],
    ids=["no language", "one language", "tie"],
)
def test_handles_degenerate_training_data(spark, examples, expected):
    model = fit_language_id_model(spark.createDataFrame(examples, LABELLED_SCHEMA))
    assert (
        tuple(
            identify_languages(create_documents_df(spark, ["kalo"]), model)
            .select("lang_pred", "score")
            .first()
        )
        == expected
    )
