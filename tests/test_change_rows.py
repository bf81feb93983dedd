"""Change rows on their way from the state of orders to Spark."""

from ordertally.streaming.state import COLUMNS, KINDS, _frame, place_versions


def test_change_rows_are_handed_over_with_their_types():
    _, rows = place_versions([(5, 0, 1, 70, True)], True, {(6, 0, 2): (90, True, None), (7, 1, 0): (10, False, "2026-03-02 00:00:00")})
    frame = _frame([("7", *row) for row in rows])
    assert [str(kind) for kind in frame.dtypes] == KINDS
    assert frame[COLUMNS[7:]].values.tolist() == [["update", False, 0, 20, 0, 20, 0, 0], ["update", True, -1, -90, -1, -90, -1, -70]]
