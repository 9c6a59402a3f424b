import pickle
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dishlane.llm import language, queries
from dishlane.llm.language import LanguageModel, SparseFeatureVector
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def make_labelled_documents_df(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (n, generate_prose(rng, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "en", "en"] * 60)
    ]
    return LanguageModel.fit(
        make_labelled_documents_df(
            spark, [*rows, (None, None, "it"), (1, "42", "nl"), (2, "word", None)]
        ),
        100,
    )


def test_languages_are_grouped_by_family(model):
    assert model.families == [["de", "en"], ["es", "fr"]] and len(model.weights) == 3


def test_classifies_unseen_texts_and_edge_case_rows(spark, model):
    rng = random.Random(12)
    rows = [
        (n, generate_prose(rng, 12, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        rows[0],
        (
            None,
            f"{generate_prose(rng, 20_000, 'en')} {generate_prose(rng, 150_000, 'es')}",
            "es",
        ),
    ]
    rows += [(100, text, "und") for text in (None, "", " ", "12 34 ?! 🙂")]
    result = model.transform(
        with_conflicting_columns(
            make_labelled_documents_df(spark, rows), "score", "lang_pred"
        )
    ).collect()
    assert [row.lang_pred for row in result] == [row.lang for row in result] and len(
        result
    ) == len(rows)
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in result
    )
    assert model.transform(make_labelled_documents_df(spark, [])).collect() == []


def test_unknown_script_gets_low_score(spark, model):
    assert (
        model.transform(
            make_documents_df(spark, [(1, "это совсем другой язык и другое письмо")])
        )
        .first()
        .score
        < 0.35
    )


def test_scores_match_per_text_reference_implementation(model):
    def predict_reference(text):
        feature_indices = language._extract_features(pa.array(text.split()))[0]
        family_margin, *lang_margins = (
            weights.dense()[feature_indices].sum()
            / language._estimate_norms(len(feature_indices))
            for weights in model.weights
        )
        lang_margin = lang_margins[int(family_margin < 0)]
        lang = model.families[int(family_margin < 0)][int(lang_margin < 0)]
        typicality = np.clip(
            (model.profiles[lang].dense()[feature_indices].mean() - 0.7) / 0.2, 0, 1
        )
        return lang, typicality / (1 + np.exp(-4 * abs(family_margin))) / (
            1 + np.exp(-4 * abs(lang_margin))
        )

    rng = random.Random(38)
    texts = [
        " ".join(
            generate_prose(rng, n, rng.choice(list(SYLLABLES)))
            for n in (9, rng.randint(1, 6))
        )
        for _ in range(80)
    ]
    predicted, (languages, scores) = model.predict(pa.array(texts)), zip(
        *map(predict_reference, texts)
    )
    assert predicted["lang_pred"].to_pylist() == list(languages)
    assert predicted["score"] == pytest.approx(scores, abs=1e-4)


def test_hundred_unlisted_languages_yield_small_families_and_compact_model(spark):
    rng = random.Random(39)
    letters = string.ascii_lowercase
    family_syllables = [
        ["".join(rng.choices(letters, k=3)) for _ in range(6)] for _ in range(13)
    ]
    syllables = {
        f"x{n:02d}": family_syllables[n % 13]
        + ["".join(rng.choices(letters, k=3)) for _ in "abcd"]
        for n in range(100)
    }

    def generate_text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30))

    fitted = LanguageModel.fit(
        make_labelled_documents_df(
            spark,
            [
                (n, generate_text(lang), lang)
                for n, lang in enumerate(list(syllables) * 6)
            ],
        )
    )
    assert sorted(fitted.families) == [
        [f"x{n:02d}" for n in range(start, 100, 13)] for start in range(13)
    ]
    assert len(fitted.weights) < 500 and len(pickle.dumps(fitted)) < 10_000_000
    assert fitted.predict(pa.array(map(generate_text, syllables)))[
        "lang_pred"
    ].to_pylist() == list(syllables)


def test_distinguishes_related_languages_by_marker_words(spark):
    rng = random.Random(13)
    markers = {"da": "af", "nb": "av", "sv": "och", "xx": "zug"}
    texts = [
        (f"{generate_prose(rng, 8)} {markers[lang]} " * 3, lang)
        for lang in list(markers) * 130
    ]
    rows = [(n, *row) for n, row in enumerate(texts)]
    fitted = LanguageModel.fit(make_labelled_documents_df(spark, rows[:400]))
    assert fitted.families == [["da", "nb", "sv"], ["xx"]]
    predicted = fitted.transform(
        make_labelled_documents_df(spark, rows[400:])
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in predicted]) > 0.95


@pytest.mark.parametrize(
    ("training", "answer"), [([], ("und", 0.0)), ([(1, "one", "xx")], ("xx", 1.0))]
)
def test_fewer_than_two_languages(spark, training, answer):
    fitted = LanguageModel.fit(make_labelled_documents_df(spark, training))
    assert_rows(
        fitted.transform(make_documents_df(spark, [(1, "a")])), [(1, "a", *answer)]
    )


def test_tie_resolves_to_first_language(spark):
    zero_vector = SparseFeatureVector.from_bytes(b"", b"")
    tied_model = LanguageModel(
        [["de", "en"], ["es"]],
        [zero_vector] * 2,
        dict.fromkeys(["de", "en", "es"], zero_vector),
    )
    assert_rows(
        tied_model.transform(make_documents_df(spark, [(1, "a")])),
        [(1, "a", "de", 0.25)],
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    result = queries.document_languages(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.98
    )
