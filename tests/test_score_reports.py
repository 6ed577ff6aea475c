"""Compare score log reports with brute-force reference implementations in pure Python."""

import math
from collections import Counter, namedtuple
from itertools import combinations, product
from statistics import fmean

import pytest

from modelyard.plans import evaluation
from modelyard.streaming import classifiers
from tests.brute_force import group_rows, percent
from tests.comparing import assert_same_rows
from tests.tables import make_edge_case_tables, make_model_tables, write_tables

Score = namedtuple(
    "Score", "id model image label prediction probability at predicted known right"
)

LABEL_MAPPINGS = {
    model: dict(sorted(entry[1:] for entry in entries))
    for model, entries in group_rows(
        make_model_tables()["model_labels"], lambda entry: entry[0]
    )
}


def decode_score(row):
    label_mapping = LABEL_MAPPINGS.get(row[1], {})
    label = str(row[3])
    predicted = label_mapping.get(row[4])
    return Score(*row, predicted, label in label_mapping.values(), label == predicted)


SCORES = [
    decode_score(row)
    for _, row in sorted(
        {row[0]: row for row in make_edge_case_tables()["score_log"]}.items()
    )
]
LATEST_SCORES = list({(score.model, score.image): score for score in SCORES}.values())


def is_probability(value):
    return value is not None and 0 <= value <= 1


def get_scores_with_confidence():
    for score in SCORES:
        confidence = dict(enumerate(score.probability or [])).get(score.prediction)
        if None not in (score.label, score.predicted) and is_probability(confidence):
            yield score, confidence


def get_scores_with_all_probabilities(model):
    valid = (
        s
        for s in SCORES
        if s.known and all(map(is_probability, s.probability or [None]))
    )
    return [
        s
        for s in valid
        if s.model == model and len(s.probability) == len(LABEL_MAPPINGS[model])
    ]


def prediction_decode():
    return [(s.id, s.model, s.label, s.predicted, s.right) for s in SCORES]


def scored_preview():
    preview = sorted(SCORES, key=lambda s: (s.label is None, s.label or 0, s.id))[:20]
    return [
        (rank, s.id, s.model, s.label, s.predicted) for rank, s in enumerate(preview, 1)
    ]


def class_precision_recall():
    for model, label_mapping in LABEL_MAPPINGS.items():
        scores = [s for s in SCORES if s.model == model and s.known]
        for label in set(label_mapping.values()):
            actual = [s for s in scores if str(s.label) == label]
            predicted = sum(s.predicted == label for s in scores)
            tp = sum(s.right for s in actual)
            error_counts = Counter(
                s.predicted for s in actual if s.predicted and not s.right
            )
            precision_recall = percent(tp, predicted), percent(tp, len(actual))
            f1 = percent(2 * tp, len(actual) + predicted)
            most_common_error = max(
                sorted(error_counts), key=error_counts.get, default=None
            )
            yield model, label, len(
                actual
            ), predicted, tp, *precision_recall, f1, most_common_error


def confident_errors():
    errors = sorted(
        (-confidence, s.id, s)
        for s, confidence in get_scores_with_confidence()
        if not s.right
    )
    for key, rows in group_rows(errors, lambda row: (row[2].model, row[2].label)):
        for rank, (neg_confidence, _, s) in enumerate(rows[:10], 1):
            yield *key, rank, s.id, s.image, s.predicted, -neg_confidence


def confidence_calibration():
    bins = group_rows(
        get_scores_with_confidence(),
        lambda row: (row[0].model, min(int(10 * row[1]), 9)),
    )
    for (model, bin_no), rows in bins:
        accepted = [
            s.right
            for (m, n), bin_rows in bins
            if m == model and n >= bin_no
            for s, _ in bin_rows
        ]
        bin_stats = (
            len(rows),
            fmean(confidence for _, confidence in rows),
            100 * fmean(s.right for s, _ in rows),
        )
        yield model, bin_no, *bin_stats, len(accepted), 100 * fmean(accepted)


def probability_quality():
    def compute_metrics(score):
        probs = score.probability
        true_index = list(LABEL_MAPPINGS[score.model].values()).index(str(score.label))
        ranked = sorted(range(len(probs)), key=lambda i: -probs[i])
        brier = sum((prob - (i == true_index)) ** 2 for i, prob in enumerate(probs))
        return (
            -math.log(max(probs[true_index], 1e-15)),
            brier,
            100 * (true_index in ranked[:3]),
        )

    for model in LABEL_MAPPINGS:
        if scores := get_scores_with_all_probabilities(model):
            yield model, len(scores), *map(fmean, zip(*map(compute_metrics, scores)))


def class_roc_auc():
    for model, label_mapping in LABEL_MAPPINGS.items():
        for index, label in label_mapping.items():
            scores = [
                s
                for s in get_scores_with_all_probabilities(model)
                if index < len(s.probability)
            ]
            pos_neg_probs = [
                [
                    s.probability[index]
                    for s in scores
                    if (str(s.label) == label) == is_positive
                ]
                for is_positive in (1, 0)
            ]
            pair_scores = [(a > b) + (a == b) / 2 for a, b in product(*pos_neg_probs)]
            yield model, index, label, *map(len, pos_neg_probs), (
                fmean(pair_scores) if pair_scores else None
            )


def model_pair_comparison():
    labelled = sorted(
        (s.model, s.image, s.right) for s in LATEST_SCORES if s.label is not None
    )
    pairs = [(a, b) for a, b in combinations(labelled, 2) if a[1] == b[1]]
    for models, paired_scores in group_rows(
        pairs, lambda pair: (pair[0][0], pair[1][0])
    ):
        outcomes = Counter((a[2], b[2]) for a, b in paired_scores)
        both, only_a, only_b, neither = (
            outcomes[outcome] for outcome in product([True, False], repeat=2)
        )
        mcnemar = (
            (only_a - only_b) ** 2 / (only_a + only_b) if only_a + only_b else None
        )
        yield *models, len(paired_scores), both, only_a, only_b, neither, mcnemar


def ensemble_vote():
    for image, scores in group_rows(LATEST_SCORES, lambda s: s.image):
        votes = Counter(s.predicted for s in scores if s.predicted)
        winner = max(sorted(votes), key=votes.get, default=None)
        yield image, votes.total(), winner, votes[winner], list(votes.values()).count(
            votes[winner]
        ) > 1


def stream_daily_accuracy():
    for key, scores in group_rows(
        (s for s in SCORES if s.at), lambda s: (s.model, s.at.date())
    ):
        known_count = sum(s.known for s in scores)
        correct_count = sum(s.right for s in scores)
        yield *key, len(scores), known_count, correct_count, percent(
            correct_count, known_count
        )


def stream_confusion_counts():
    counts = Counter(
        (s.model, s.label, s.predicted)
        for s in LATEST_SCORES
        if s.known and s.predicted
    )
    return [(*key, image_count) for key, image_count in counts.items()]


REFERENCE_IMPLEMENTATIONS = {
    evaluation.prediction_decode: prediction_decode,
    evaluation.scored_preview: scored_preview,
    evaluation.class_precision_recall: class_precision_recall,
    evaluation.confident_errors: confident_errors,
    evaluation.confidence_calibration: confidence_calibration,
    evaluation.probability_quality: probability_quality,
    evaluation.class_roc_auc: class_roc_auc,
    evaluation.model_pair_comparison: model_pair_comparison,
    evaluation.ensemble_vote: ensemble_vote,
    classifiers.stream_daily_accuracy: stream_daily_accuracy,
    classifiers.stream_confusion_counts: stream_confusion_counts,
}


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_implementation(spark, awkward_tables, job):
    expected = list(REFERENCE_IMPLEMENTATIONS[job]())
    assert len(expected) > 3
    assert_same_rows(job(spark, awkward_tables).collect(), expected)


def test_top3_accuracy_with_five_classes(spark, tmp_path):
    labels = [(1, index, str(index)) for index in range(5)]
    log = [
        (label, 1, label, label, 0.0, [0.1, 0.2, 0.2, 0.2, 0.3], None)
        for label in (0, 2, 3, 4)
    ]
    data_dir = write_tables(tmp_path, model_labels=labels, score_log=log)
    assert evaluation.probability_quality(spark, data_dir).first().top3_pct == 50
