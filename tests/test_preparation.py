"""Tests for parsing, sampling, features, labels and the output tables of preparation jobs."""

import pytest

from modelyard.functions.sampling import in_sample
from modelyard.operators.features import (
    as_vector,
    assemble_features,
    binarize,
    feature_columns,
)
from modelyard.operators.labels import class_labels, encode_labels, fit_label_dictionary
from modelyard.operators.lines import parse_vectors
from modelyard.plans.digit_preparation import (
    binarized_vectors,
    digit_csv_ingest,
    feature_vectors,
)
from modelyard.plans.point_preparation import point_lines_parse
from modelyard.sources.storage import Folder
from modelyard.sources.tables import inline_table
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.stopping import stop_before_publishing
from tests.tables import NAN, read_rows, write_tables


def test_parse_vectors_returns_features_and_status(spark):
    expected = {
        "1,2,": ([1.0, 2.0], "ok"),
        " 3 ,\t4e1": ([3.0, 40.0], "ok"),
        "1,2,3": ([1.0, 2.0, 3.0], "wrong_dimension"),
        "1,2, ": (None, "unparsable"),
        "1e999,2": (None, "unparsable"),
        "": (None, "unparsable"),
        None: (None, "unparsable"),
    }
    parsed_df = parse_vectors(
        inline_table(spark, zip(expected), "line string"), dimension=2
    )
    assert {line: tuple(rest) for line, *rest in parsed_df.collect()} == expected


@pytest.mark.parametrize("separator", ["|", ";", "\t", " "])
def test_custom_separators_are_treated_as_literals(spark, separator):
    lines_df = inline_table(spark, [(f"1{separator}2.5{separator}",)], "line string")
    assert parse_vectors(lines_df, separator=separator).first().features == [1.0, 2.5]


def test_strict_parsing_raises_only_on_unparsable_lines(spark, tmp_path):
    valid_rows = [(1, 1, "1,2"), (2, 1, "3")]
    valid_dir = write_tables(tmp_path / "a", point_lines=valid_rows)
    assert point_lines_parse(spark, valid_dir, strict=True).count() == 3
    invalid_dir = write_tables(tmp_path / "b", point_lines=[*valid_rows, (3, 1, "x,1")])
    with pytest.raises(Exception, match="unparsable line: x,1"):
        point_lines_parse(spark, invalid_dir, strict=True)


def test_every_point_line_is_either_parsed_or_quarantined(
    spark, awkward_tables, tmp_path
):
    point_lines_parse(spark, awkward_tables, out_dir=tmp_path)
    out = Folder(spark, str(tmp_path))
    ids = [
        row.line_id
        for name in ("vectors", "quarantine")
        for row in out.read(name).collect()
    ]
    assert sorted(ids) == sorted(
        row[0] for row in read_rows(awkward_tables, "point_lines")
    )


def test_sample_depends_only_on_keys_and_grows_with_fraction(spark):
    def sample_ids(num_partitions, fraction):
        df = spark.range(-50, 500, numPartitions=num_partitions).filter(
            in_sample("id", fraction)
        )
        return {row.id for row in df.collect()}

    assert sample_ids(1, 0.2) == {
        key for key in range(-50, 500) if brute_force.in_sample(key, 0.2)
    }
    assert (
        sample_ids(1, 0.2) == sample_ids(4, 0.2) < sample_ids(3, 0.5) < sample_ids(2, 1)
    )


def test_trailing_label_column_is_excluded_from_features(spark):
    df = inline_table(spark, [(1, 2.5, 7)], "`a.b` int, `c``d` double, label int")
    assembled_df = assemble_features(df, feature_columns(df, ["label"]))
    assert assembled_df.first().asDict() == {"label": 7, "features": [1.0, 2.5]}


def test_binarize_sets_only_values_strictly_above_threshold(spark):
    df = as_vector(
        inline_table(spark, [([127, 127.5, 128, NAN],)], "features array<double>")
    )
    assert binarize(df, 127.5).first().binarized.toArray().tolist() == [0, 0, 1, 0]


def test_labels_are_indexed_by_frequency_then_lexicographically(spark):
    train_df = inline_table(spark, enumerate([2, 10, 3, 3, None]), "id int, label int")
    assert class_labels(train_df) == ("3", "10", "2")
    test_df = inline_table(spark, enumerate([2, 99, None]), "id int, label int")
    encoded_df = encode_labels(test_df, fit_label_dictionary(train_df), row_key="id")
    assert_same_rows(encoded_df.collect(), [(0, 2, 2)])


@pytest.mark.parametrize("stop_at", ["images", "quarantine"])
def test_ingest_writes_each_line_once_after_restart(
    spark, awkward_tables, tmp_path, stop_at
):
    with stop_before_publishing(stop_at):
        digit_csv_ingest(spark, awkward_tables, out_dir=tmp_path)
    statuses = digit_csv_ingest(spark, awkward_tables, out_dir=tmp_path).collect()

    out = Folder(spark, str(tmp_path))
    lines = {row[0]: row[3] for row in read_rows(awkward_tables, "digit_lines")}
    expected_images = [
        (row.line_id, row.label, *map(int, lines[row.line_id].split(",")[1:]))
        for row in statuses
        if row.status == "ok"
    ]
    assert out.read("images").columns == [
        "line_id",
        "label",
        *(f"p{i}" for i in range(784)),
    ]
    assert_same_rows(out.read("images").collect(), expected_images)
    assert_same_rows(
        out.read("quarantine").select("line_id", "line", "status").collect(),
        [
            (row.line_id, lines[row.line_id], row.status)
            for row in statuses
            if row.status != "ok"
        ],
    )


def test_vectors_are_written_and_incomplete_images_counted(
    spark, awkward_tables, tmp_path
):
    feature_vectors(spark, awkward_tables, out_dir=tmp_path)
    out = Folder(spark, str(tmp_path))
    ids, _, pixels = brute_force.complete_images(awkward_tables, "digit_train")
    actual = {
        row.image_id: row.features.tolist() for row in out.read("vectors").collect()
    }
    assert actual == dict(zip(ids, pixels.tolist()))
    incomplete_count = len(read_rows(awkward_tables, "digit_train")) - len(ids)
    assert out.read("set_aside").count() == incomplete_count > 0
    assert tuple(out.read("counts").first()) == (len(ids), incomplete_count)


def test_binarized_output_retains_original_features(spark, awkward_tables, tmp_path):
    binarized_vectors(spark, awkward_tables, out_dir=tmp_path)
    rows = Folder(spark, str(tmp_path)).read("vectors").collect()
    assert rows
    assert all(
        ((row.features.toArray() > 127.5) == row.binarized.toArray()).all()
        for row in rows
    )
