"""Check that unpickling matches Python's behavior and that payloads cannot execute code or exhaust memory.

The malicious and corrupt payloads are synthetic test data.
"""

import io
import os
import pickle
import tracemalloc
from contextlib import contextmanager

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trackmill.functions import pickles
from trackmill.functions.pickles import (
    StoredObject,
    load_plain,
    read_objects,
    get_string_field,
)
from trackmill.functions.printed import printed_length

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text(max_size=300)
)
PLAIN_DATA = st.recursive(
    SCALARS,
    lambda children: st.lists(children)
    | st.tuples(children, children)
    | st.dictionaries(st.text(), children),
    max_leaves=8,
)
MESSAGE = {"track_uri": "music:track:abc", "other_field": "feed-1"}


def read_all_objects(data: bytes) -> list:
    return list(read_objects(io.BytesIO(data), 0, len(data)))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(PLAIN_DATA, st.integers(0, 5)), max_size=4))
def test_objects_round_trip_with_raw_bytes_for_all_protocols(cases):
    serialized = [(value, pickle.dumps(value, protocol)) for value, protocol in cases]
    assert read_all_objects(b"".join(payload for _, payload in serialized)) == [
        StoredObject(*pair) for pair in serialized
    ]
    assert [load_plain(payload + b"rest") for _, payload in serialized] == [
        value for value, _ in cases
    ]


def test_objects_can_span_blocks_and_exceed_block_size(monkeypatch):
    monkeypatch.setattr(pickles, "_BLOCK_BYTES", 100)
    values = [
        MESSAGE,
        MESSAGE,
        "x" * 100_000,
        [[number] for number in range(500)],
        {b"bytes"},
        MESSAGE,
    ]
    assert [
        obj.value for obj in read_all_objects(b"".join(map(pickle.dumps, values)))
    ] == values


def test_objects_with_long_memo_indexes_are_readable():
    value = [[number] for number in range(500)]
    assert load_plain(pickle.dumps(value, 2)) == value

    archive = io.BytesIO()
    pickler = pickle.Pickler(archive, 2)
    for entry in value:
        pickler.dump(entry)
    assert [obj.value for obj in read_all_objects(archive.getvalue())] == value


@pytest.mark.parametrize("protocol", range(6))
def test_pickled_callable_is_never_executed(protocol, tmp_path):
    class MaliciousObject:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "proof"),)

    payload = pickle.dumps(MaliciousObject(), protocol)
    with pytest.raises(pickle.UnpicklingError, match="names"):
        load_plain(payload)
    assert [
        obj.error is None
        for obj in read_all_objects(pickle.dumps(1) + payload + pickle.dumps(2))
    ] == [True, False]
    assert not (tmp_path / "proof").exists()


@pytest.mark.parametrize("protocol", [0, 2, 4])
def test_truncated_object_reports_error_at_every_length(protocol):
    payload = pickle.dumps(MESSAGE, protocol)
    for length in range(1, len(payload)):
        assert [
            obj.error is None for obj in read_all_objects(payload + payload[:length])
        ] == [True, False]


@contextmanager
def memory_below(n_bytes: int):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < n_bytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "payload", [b"\x80\x04}r\x00\x00\x00\x71.", b"}p1600000000\n."]
)
def test_huge_memo_index_uses_bounded_memory(payload):
    with memory_below(4 << 20):
        assert [obj.value for obj in read_all_objects(payload * 2)] == [
            load_plain(payload),
            {},
        ]


@pytest.mark.parametrize("junk", [b"Xxxxx", b"\x8exxxxxxxx", b"V"])
def test_oversized_corrupt_value_is_rejected_with_bounded_memory(junk):
    archive = pickle.dumps(MESSAGE) + junk + b"x" * (30 << 20)
    with memory_below(4 << 20):
        assert [obj.error is None for obj in read_all_objects(archive)] == [True, False]


def test_heavily_shared_tuple_leaves_object_and_archive_readable():
    values = [
        MESSAGE,
        MESSAGE | {"extra": [tuple(range(5000))] * 4000},
        *[MESSAGE] * 100,
    ]
    uris = [
        get_string_field(obj.value, "track_uri")
        for obj in read_all_objects(b"".join(map(pickle.dumps, values)))
    ]
    assert uris == [MESSAGE["track_uri"]] * 102


@pytest.mark.parametrize(
    "nesting",
    [
        pickle.TUPLE1 * 200_000,
        (pickle.DUP + pickle.TUPLE2) * 60,
        b"q\x000(h\x00h\x00h\x00t" * 40,
    ],
    ids=["deep", "doubled", "remembered"],
)
def test_malicious_keys_are_hashed_and_compared_without_hanging(nesting):
    entry = pickle.EMPTY_TUPLE + nesting + pickle.NONE + pickle.SETITEM
    malicious_obj, next_obj = read_all_objects(
        pickle.EMPTY_DICT + entry + entry + pickle.STOP + pickle.dumps(MESSAGE)
    )
    assert (len(malicious_obj.value), next_obj.value) == (1, MESSAGE)


@settings(deadline=None, database=None)
@given(PLAIN_DATA, st.frozensets(SCALARS | st.tuples(st.binary())))
def test_printed_length_matches_str_length(value, members):
    cyclic_list = [value, members, set(members), {members: (value,)}]
    cyclic_list.append({"again": (cyclic_list, cyclic_list[-1])})
    for obj in (value, cyclic_list):
        assert printed_length(load_plain(pickle.dumps(obj))) == len(str(obj))


def test_printed_length_measures_shared_lists_without_building_string():
    value = innermost = []
    for _ in range(40):
        value = [value, value]
    with memory_below(1 << 20):
        assert printed_length(value) == 6 * 2**40 - 4
    innermost.append(value)
    assert printed_length(value) is None
    assert (
        printed_length(
            load_plain(pickle.EMPTY_LIST * 5000 + pickle.APPEND * 4999 + pickle.STOP)
        )
        == 10_000
    )


@pytest.mark.parametrize("protocol", range(6))
def test_many_shared_and_cyclic_tuples_are_readable(protocol):
    shared_tuple, cyclic_tuple = (1, (2, "x")), ([],)
    cyclic_tuple[0].append(cyclic_tuple)
    value = {
        shared_tuple: [shared_tuple] * 1_000,
        "grid": tuple((row, (row, shared_tuple)) for row in range(5_000)),
        "circle": cyclic_tuple,
    }
    assert str(load_plain(pickle.dumps(value, protocol))) == str(value)


def test_io_error_propagates_instead_of_marking_object_corrupt():
    class FailingStream(io.BytesIO):
        def readline(self, limit):
            raise OSError("connection lost")

    with pytest.raises(OSError):
        list(read_objects(FailingStream(pickle.dumps(MESSAGE, 0)), 0, 1))


def test_get_string_field_returns_only_string_values_from_dicts():
    values = [{"a": "x"}, {"a": "é\ud800"}, {"a": b"x"}, {"a": None}, {}, ["a"], "a"]
    assert [get_string_field(value, "a") for value in values] == [
        "x",
        "é?",
        None,
        None,
        None,
        None,
        None,
    ]
