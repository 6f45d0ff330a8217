import math
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlehouse.llm import queries
from candlehouse.llm.boosting import fit_forest
from candlehouse.llm.dictionaries import (
    compressed_lengths,
    build_dictionary,
    split_into_windows,
)
from candlehouse.llm.language import (
    BUCKET_BITS,
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from candlehouse.llm.quality import fit_quality, filter_by_quality, score_quality
from candlehouse.llm.sampling import collect_by_label, in_fold, sample_labelled_texts
from candlehouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    ENGLISH,
    GERMAN,
    SPANISH,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [None, "", " \n", "!?", "x", "y" * 300_000]
# Nonsense words used as placeholders for insults.
INSULTS = ["zorgle", "fnub", "quaxit"]


def rude(seed, words=60):
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def junk(seed):
    return (
        generate_text(seed, 60).upper().replace(" ", "$$$ ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * (30 + seed)
    )


def make_labelled_documents(spark, label_col, negatives, positives):
    """Build documents and labels. The labels include a null label, a null ID, a duplicate row and an orphaned label."""
    rows = [
        (doc_id, int(doc_id >= len(negatives)))
        for doc_id in range(len(negatives) + len(positives))
    ]
    labels_df = table(
        spark,
        [*rows, rows[0], (1, None), (None, 1), (10**6, 1)],
        f"doc_id long, {label_col} int",
    )
    return with_conflicting_columns(
        documents(spark, [*negatives, *positives])
    ), with_conflicting_columns(labels_df)


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [*range(-3, 20), None]
    rows = collect_by_id(
        documents(spark, [""] * len(ids), ids).withColumn(
            "held", in_fold("doc_id", 5, 1)
        )
    )
    assert all(
        rows[doc_id].held
        == (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id in ids
    )


def test_sampling_respects_size_limits(spark):
    docs_df, labels_df = make_labelled_documents(
        spark,
        "quality",
        [generate_text(seed, 30) for seed in range(150)],
        ["copy"] * 50,
    )
    assert 20 <= sample_labelled_texts(docs_df, labels_df, "quality", 30).count() <= 30
    sample = collect_by_label(
        sample_labelled_texts(docs_df, labels_df, "quality", 1000), 4000
    )
    assert (
        1000 < sum(map(len, sample[0][0])) <= 2000
        and sample[0][1] == 150
        and sample[1] == (["copy"], 50)
    )


def test_forest_learns_interaction_and_ignores_constant_feature():
    features = np.random.default_rng(0).random((3000, 3)) * [1, 1, 0]
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000])
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )
    assert not np.any((forest.features == 2) & np.isfinite(forest.thresholds))


def test_vectorized_prediction_matches_per_tree_traversal():
    features = np.random.default_rng(1).integers(4, size=(300, 3)).astype(float)
    forest = fit_forest(features, (features.sum(axis=1) % 3 == 0).astype(int), trees=10)

    def get_leaf_value(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        return get_leaf_value(
            row,
            tree,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    margins = [
        forest.bias + sum(get_leaf_value(row, tree) for tree in range(10))
        for row in features
    ]
    assert forest.probabilities(features) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_language_probabilities_match_naive_subword_averaging():
    normal = np.random.default_rng(0).standard_normal
    texts = ["Grüne  Straße", "a a\tb", generate_text(1, 30)]
    model = LanguageIdentifier(
        "xyz", normal((2**BUCKET_BITS, 2)), normal((2, 3)), np.zeros(3), 0
    )

    def get_embedding(subword):
        hash_value = 0
        for byte in subword:
            hash_value = (hash_value + byte + 1) * 0x9E3779B1 % 2**32
        return model.embeddings[hash_value >> 32 - BUCKET_BITS]

    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        words = [f" {word} ".encode() for word in text.lower().split()]
        subwords = [
            word[i : i + size]
            for word in words
            for size in range(1, 6)
            for i in range(len(word) - size + 1)
        ]
        exp_logits = np.exp(
            np.mean(list(map(get_embedding, subwords)), axis=0) @ model.weights
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_language_ties_resolve_to_first_language(spark):
    tied_model = LanguageIdentifier(
        ["de", "en"], np.zeros((2**BUCKET_BITS, 1)), np.zeros((1, 2)), np.zeros(2), 0.5
    )
    row = identify_languages(documents(spark, ["text"]), tied_model).first()
    assert (row.lang_pred, row.score, row.accepted) == ("de", 0.5, True)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_score_threshold_is_inclusive(spark, fit, score):
    docs_df = documents(spark, ["some text"])
    model = fit(docs_df, table(spark, [], "doc_id long, quality int, toxic int"))
    doc_score = score(docs_df, model).first().score
    assert [
        score(docs_df, model, threshold).first().predicted
        for threshold in (doc_score, math.nextafter(doc_score, 1))
    ] == [1, 0]


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.quality_scores, 5, 0),
        (queries.toxicity_scores, 4, 2),
        (queries.document_languages, 5, 0),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, side_by_side, request, query, folds, fold
):
    def compute_scores(query, folds, fold, flip_held_out):
        folder = tmp_path_factory.mktemp("corpus")
        rows = []
        for doc_id in range(60):
            label = doc_id % 2 ^ (
                flip_held_out and zlib.crc32(str(doc_id).encode()) % folds == fold
            )
            rows.append(
                (
                    doc_id,
                    rude(doc_id) if doc_id % 2 else generate_text(doc_id, 40, GERMAN),
                    ["de", "en"][label],
                    label,
                    label,
                )
            )
        for name in ("documents", "labels"):
            corpus_df = table(
                spark,
                rows,
                "doc_id long, text string, lang string, quality int, toxic int",
            )
            corpus_df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return collect_by_id(query(spark, str(folder)))

    assert side_by_side(
        request.node,
        lambda **params: compute_scores(**params, flip_held_out=False)
        == compute_scores(**params, flip_held_out=True),
    )


def test_quality_model_classifies_unseen_text_and_handles_edge_cases(spark):
    high_quality_texts = [generate_text(seed, 60) for seed in range(60)]
    model = fit_quality(
        *make_labelled_documents(
            spark, "quality", list(map(junk, range(40))), high_quality_texts
        )
    )
    texts = [
        generate_text(100, 50),
        generate_text(100, 50),
        generate_text(101, 50_000),
        junk(100),
        junk(101),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *range(1, len(texts))])
    )
    rows = collect_by_id(score_quality(docs_df, model))
    assert [rows[doc_id].predicted for doc_id in (None, 1, 3, 4)] == [1, 1, 0, 0]
    assert rows[None].score == rows[1].score and rows[5].score == rows[6].score
    assert all(0 <= row.score <= 1 and row.key == "extra" for row in rows.values())
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df
    ).keys() == {doc_id for doc_id, row in rows.items() if row.predicted}


def test_toxicity_model_detects_insults_at_any_position_and_handles_edge_cases(spark):
    non_toxic_texts = [generate_text(seed, 60) for seed in range(150)]
    model = fit_toxicity(
        *make_labelled_documents(
            spark, "toxic", non_toxic_texts, list(map(rude, range(40)))
        )
    )
    texts = [
        rude(500),
        rude(500),
        "FNUB!",
        f"{generate_text(1, 3000)} {rude(501)}",
        generate_text(502, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        score_toxicity(
            with_conflicting_columns(
                documents(spark, texts, [None, *range(1, len(texts))])
            ),
            model,
        )
    )
    assert [rows[doc_id].predicted for doc_id in (None, *range(1, len(texts)))] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert rows[None].score == rows[1].score and all(
        0 <= row.score <= 1 for row in rows.values()
    )


def test_toxicity_dictionaries_contain_class_vocabulary_and_are_both_required(spark):
    non_toxic_texts = [generate_text(seed, 60, ENGLISH + GERMAN) for seed in range(90)]
    toxic_texts = list(map(rude, range(30)))
    model = fit_toxicity(
        *make_labelled_documents(spark, "toxic", non_toxic_texts, toxic_texts)
    )
    empty_dictionary = build_dictionary(pa.array([], pa.string()))
    membership = [
        [word in dictionary.split() for word in (b"the", b"der", b"fnub")]
        for dictionary in (model.ordinary, model.toxic)
    ]
    assert membership == [[True, True, False], [True, False, True]]

    def predict_toxic(model):
        return [
            row["score"] >= 0.3
            for row in model.assess(
                pa.array([generate_text(500, 60), rude(500)])
            ).to_pylist()
        ]

    assert predict_toxic(model) == [False, True]
    assert predict_toxic(replace(model, ordinary=empty_dictionary)) == [True, True]
    assert predict_toxic(replace(model, toxic=empty_dictionary)) == [False, False]


def test_windows_cover_every_word_and_are_compressed_independently():
    texts = ["Donaudampfschiff, the-END!", "", "很长的没有空格的一句话 the the"]
    vocabulary, window_ids, row_indices = split_into_windows(pa.array(texts), 6)
    words = [
        (row_index, f" {word}")
        for row_index, text in enumerate(texts)
        for word in re.findall(r"\w+", text.lower())
    ]
    expected = [
        (row_index, word[i : i + 6])
        for row_index, word in words
        for i in range(0, len(word), 6)
    ]
    assert list(zip(row_indices, vocabulary.take(window_ids).to_pylist())) == expected
    dictionary = build_dictionary(vocabulary[:2])
    individual_lengths = [
        compressed_lengths(vocabulary[i : i + 1], dictionary)[0]
        for i in range(len(vocabulary))
    ]
    assert list(compressed_lengths(vocabulary, dictionary)) == individual_lengths


def test_identifies_known_languages_and_rejects_unknown_language(spark):
    vocabularies = {"en": ENGLISH, "de": GERMAN, "es": SPANISH}
    rows = [
        (generate_text(seed, 80, vocab), lang)
        for lang, vocab in vocabularies.items()
        for seed in range(30)
    ]
    docs_df = table(
        spark,
        [*rows, (None, "fr"), ("123", "it"), (generate_text(1, 9), None)],
        "text string, lang string",
    )
    model = fit_language_identifier(with_conflicting_columns(docs_df))
    assert model.languages == ["de", "en", "es"]
    texts = [
        *(generate_text(99, 12, vocab) for vocab in vocabularies.values()),
        generate_text(1, 60_000, GERMAN),
        "한국어",
        None,
        "",
        "12 !?",
    ]
    predictions = collect_by_id(
        identify_languages(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert [
        predictions[doc_id].lang_pred
        for doc_id in range(4)
        if predictions[doc_id].accepted
    ] == ["en", "de", "es", "de"]
    assert predictions[4].lang_pred in vocabularies and not predictions[4].accepted
    assert {
        (
            predictions[doc_id].lang_pred,
            predictions[doc_id].score,
            predictions[doc_id].accepted,
        )
        for doc_id in (5, 6, 7)
    } == {("und", 0, False)}


@pytest.mark.parametrize("known", [[], [(0, 1, 0)]])
def test_models_handle_no_labels_or_single_class(spark, known):
    docs_df = documents(spark, ["some text"])
    labels_df = table(spark, known, "doc_id long, quality int, toxic int")
    quality_model = fit_quality(docs_df, labels_df)
    toxicity_model = fit_toxicity(docs_df, labels_df)
    language_identifier = fit_language_identifier(
        docs_df.withColumn("lang", F.lit("en" if known else None).cast("string"))
    )
    assert (
        score_quality(docs_df, quality_model).first().score
        >= 0.5
        >= score_toxicity(docs_df, toxicity_model).first().score
    )
    assert identify_languages(docs_df, language_identifier).first().lang_pred == (
        "en" if known else "und"
    )
    for score, model in (
        (score_quality, quality_model),
        (score_toxicity, toxicity_model),
        (identify_languages, language_identifier),
    ):
        assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("query", "name", "truth", "guess", "least"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.96),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.96),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, data_root, query, name, truth, guess, least
):
    labels_df = spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
    held_out_df = (
        query(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(F.avg((F.col(truth) == F.col(guess)).cast("int"))).first()[0]
        >= least
    )
