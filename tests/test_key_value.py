"""Key/value text joins on small inputs read from text files."""

import pytest

from keelson.plans.key_value import key_value_text_join


def test_join_of_text_files(spark, tmp_path):
    """Repeats multiply, later tabs belong to the value, and the empty key is a key."""
    (tmp_path / "left.txt").write_text('1\ta\n1\ta\n01\tb\nlone\n\tempty key\n2\t"q"\tmore\n')
    (tmp_path / "right.txt").write_text("1\tx\n1\ty\n 1\tz\n\n2\t\n")
    paths = {"left_path": str(tmp_path / "left.txt"), "right_path": str(tmp_path / "right.txt")}
    inner = [("", "empty key", ""), ("1", "a", "x"), ("1", "a", "x"), ("1", "a", "y"), ("1", "a", "y"), ("2", '"q"\tmore', "")]
    lone = [("01", "b", None), ("lone", "", None), (" 1", None, "z")]
    rows = lambda how: sorted(map(tuple, key_value_text_join(spark, "", how, **paths).collect()), key=str)
    assert rows("inner") == sorted(inner, key=str)
    assert rows("outer") == sorted(inner + lone, key=str)


def test_other_join_types_are_rejected(spark):
    with pytest.raises(ValueError):
        key_value_text_join(spark, "", "cross")
