"""CSV exports with difficult text (made up for the test) come back unchanged."""

from itinera.sources.csv import DIALECT, filled_fields, read_csv_export


def test_text_survives_a_round_trip(spark, tmp_path):
    texts = [' padded ', 'say "hi", twice', 'back\\slash', 'two\nlines', 'two\r\nlines', 'zażółć 旅', "\\", '"', '#x', None, '']
    rows = [(f"id{i}", t, None) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "`Trip Id` string, `Survey Body_Other` string, `EMPTY` string")
    made.write.csv(str(tmp_path / "export"), **DIALECT)
    back = read_csv_export(spark, str(tmp_path / "export"))
    assert back.columns == ["trip_id", "survey_body_other", "empty"]
    assert {r[0]: r[1] for r in back.collect()} == {i: t or None for i, t, _ in rows}
    assert {r[0] for r in back.select(filled_fields(back)).collect()} == {1, 2}
