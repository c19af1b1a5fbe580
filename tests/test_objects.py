"""Object store jobs against a sequential model of the store, on hand-made and random logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators import keyed
from tallyframe.schemas import CHANGES, OBJECTS

from .conftest import rows


def _model(stored, log):
    """Apply the log one request at a time: returns (final table, {seq: (status, returned)})."""
    table = dict(stored)
    outcomes = {}
    for seq, op, key, data in sorted(log, key=lambda r: r[0]):
        if op not in keyed.OPS or key is None or (op == "put" and data is None):
            outcomes[seq] = (None, None)
        elif op == "put":
            outcomes[seq] = (1, None) if key in table else (0, None)
            table.setdefault(key, data)
        elif op == "get":
            outcomes[seq] = (0, table[key]) if key in table else (1, None)
        else:
            outcomes[seq] = (0, None) if table.pop(key, None) is not None else (1, None)
    return table, outcomes


def _frames(spark, stored, log):
    return spark.createDataFrame(list(stored.items()), OBJECTS), spark.createDataFrame(log, CHANGES)


def _check(spark, stored, log, chunk_width):
    objects, changes = _frames(spark, stored, log)
    table, outcomes = _model(stored, log)
    assert rows(keyed.apply_changes(objects, changes, chunk_width)) == sorted(table.items(), key=repr)
    got = {r.seq: (r.status, None if r.returned is None else bytes(r.returned))
           for r in keyed.change_outcomes(objects, changes, chunk_width).collect()}
    assert got == outcomes
    assert rows(keyed.list_keys(objects, changes, chunk_width)) == sorted(((k,) for k in table), key=repr)


def test_hand_worked_log(spark):
    stored = {"a": b"A0", "b": b"B0", " a": b"space"}
    log = [
        (1, "get", "a", None),
        (2, "put", "a", b"A1"),
        (3, "remove", "a", None),
        (4, "get", "a", None),
        (5, "put", "a", b"A2"),
        (6, "put", "a", b"A3"),
        (7, "get", "a", None),
        (8, "remove", "zzz", None),
        (9, "PUT", "b", b"x"),
        (10, "put", None, b"x"),
        (11, "put", "c", None),
        (12, "remove", "b", None),
        (13, "remove", "b", None),
        (14, "put", "", b""),
        (15, "get", "", None),
    ]
    for width in (2, 1 << 20):
        _check(spark, stored, log, width)


_ops = st.sampled_from(["put", "get", "remove", "bad"])
_keys = st.sampled_from(["k1", "k2", "k3", None])
_data = st.one_of(st.none(), st.binary(max_size=3))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.dictionaries(st.sampled_from(["k1", "k2", "k4"]), st.binary(min_size=1, max_size=3), max_size=3),
    log=st.lists(st.tuples(_ops, _keys, _data), max_size=25),
    width=st.sampled_from([1, 3, 64]),
)
def test_random_logs_match_model(spark, stored, log, width):
    numbered = [(i * 7 - 40, op, key, data) for i, (op, key, data) in enumerate(log)]
    _check(spark, stored, numbered, width)


def test_bulk_insert_and_delete(spark):
    stored = {"a": b"1", "b": b"2"}
    log = [(1, "put", "a", b"x"), (2, "put", "c", b"3"), (3, "put", "c", b"4"), (4, "remove", "b", None),
           (5, "remove", "b", None), (6, "remove", "q", None), (7, "get", "a", None), (8, "get", "c", None)]
    objects, changes = _frames(spark, stored, log)
    assert rows(keyed.put_if_absent(objects, changes)) == [("a", b"1"), ("b", b"2"), ("c", b"3")]
    assert rows(keyed.put_if_absent_results(objects, changes)) == [(1, "a", 1), (2, "c", 0), (3, "c", 1)]
    assert rows(keyed.remove_objects(objects, changes)) == [("a", b"1")]
    assert rows(keyed.remove_results(objects, changes)) == [(4, "b", 0), (5, "b", 1), (6, "q", 1)]
    assert rows(keyed.get_objects(objects, changes)) == [(7, "a", b"1", 0), (8, "c", None, 1)]
