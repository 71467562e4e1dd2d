import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from centrum.operators.features import line_class, read_delimited, select_features, usable_points


def lines(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id long, line string")


def test_usable_and_dropped_lines(spark):
    rows = ["a,1,2", ",1,2", "a, 1.5 ,1e3", "a,1d,0x1p3", "a,,2", "a,,abc", "a,1,", "a,1", "",
            "a,abc,,z", "a,NaN,2", "a,Infinity,2", "a,\t2\r,-0", "a, ,2"]
    got = {r.line_id: r.features for r in usable_points(lines(spark, rows), [1, 2]).collect()}
    assert got == {0: [1.0, 2.0], 1: [1.0, 2.0], 2: [1.5, 1000.0], 3: [1.0, 8.0], 12: [2.0, -0.0]}


@pytest.mark.parametrize("bad", ["name,x,y", "a,1,2x", '"p,q",1,2', "a,inf,2", "a,20 430,1"])
def test_text_in_a_selected_field_fails(spark, bad):
    with pytest.raises(PySparkException):
        usable_points(lines(spark, [bad]), [1, 2]).collect()


def test_lenient_mode_drops_text(spark):
    assert usable_points(lines(spark, ["name,x,y", "a,1,2"]), [1, 2], strict=False).count() == 1


def test_positions_keep_order_and_repeats(spark):
    df = select_features(lines(spark, ["a,1,2", "a,NaN,", "b,3,4"]), [2, 1, 1])
    got = {r.line_id: r.features for r in df.collect()}
    assert got[0] == [2.0, 1.0, 1.0] and got[1] is None and got[2] == [4.0, 3.0, 3.0]


def test_split_keeps_empty_and_quoted_pieces(spark):
    rows = read_delimited(lines(spark, ["", "a,,", '"x, y",1'])).orderBy("line_id").collect()
    assert [r.fields for r in rows] == [[""], ["a", "", ""], ['"x', ' y"', "1"]]
    assert [r.n_fields for r in rows] == [1, 3, 3]


def test_line_classes(spark):
    rows = ["", "a,b", "a,b,c,d,e,,1", "a,b,c,d,e,NaN,1", "a,b,c,d,e,1,2", "a,b,c,d,e,1,2,3"]
    got = line_class(lines(spark, rows), [5, 6]).orderBy("line_id").select("line_class", "wide").collect()
    assert [r.line_class for r in got] == ["empty", "short", "missing", "nonfinite", "usable", "usable"]
    assert [r.wide for r in got] == [False, False, False, False, False, True]


def test_bad_positions_rejected(spark):
    with pytest.raises(ValueError):
        usable_points(lines(spark, ["a"]), [])
    with pytest.raises(ValueError):
        usable_points(lines(spark, ["a"]), [-1])
    assert F is not None


def test_a_field_of_spaces_fails_unless_another_is_missing(spark):
    rows = select_features(lines(spark, ["x,,1", "x, ,", "x,y"]), [1, 2]).collect()
    assert [r.features for r in rows] == [None] * 3
    with pytest.raises(Exception, match="non-numeric"):
        select_features(lines(spark, ["x, ,1"]), [1, 2]).collect()
