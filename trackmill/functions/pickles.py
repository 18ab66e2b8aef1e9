"""Reading Python's pickle format without running anything that the bytes name. These helpers run inside tasks.

Refusing classes is not enough: one damaged byte can announce gigabytes of text or of memo, and a dict key of nested
tuples can crash the usual unpickler or keep it busy for years. So an object's end is found before it is loaded, and one
with tuples or far memo indexes is loaded in a slower way that neither can harm. No plain object is turned away.
"""

import io
import pickle
import pickletools
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Any, BinaryIO, NamedTuple, NoReturn

_BLOCK_BYTES = 1 << 20
# For each opcode the size of its argument, and for the kinds of argument that state their own size, the size of that.
_ARGUMENT_BYTES = {
    opcode.code.encode("latin-1"): opcode.arg.n if opcode.arg else 0
    for opcode in pickletools.opcodes
}
_COUNT_BYTES = {
    pickletools.TAKEN_FROM_ARGUMENT1: 1,
    pickletools.TAKEN_FROM_ARGUMENT4: 4,
    pickletools.TAKEN_FROM_ARGUMENT4U: 4,
    pickletools.TAKEN_FROM_ARGUMENT8U: 8,
}
_HASHABLE_CONTAINERS = (
    pickle.TUPLE,
    pickle.TUPLE1,
    pickle.TUPLE2,
    pickle.TUPLE3,
    pickle.FROZENSET,
)
_PROTOCOL_HEADER_PATTERN = re.compile(rb"\x80[\x02-\x05]")
_UNSAFE_OPCODES = (pickle.GLOBAL, pickle.STACK_GLOBAL, pickle.INST, pickle.BUILD)


class StoredObject(NamedTuple):
    """One object of a stream with its bytes, or the reason why the bytes at that place are not an object."""

    value: Any = None
    payload: bytes | None = None
    error: str | None = None
    n_damaged_bytes: int | None = None

    @property
    def n_bytes(self) -> int | None:
        """How far it is to the next object; None after bytes that end the reading."""
        return self.n_damaged_bytes if self.error else len(self.payload)


class _PlainDataUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> NoReturn:
        raise pickle.UnpicklingError(f"the payload names {module}.{name}")


class _HashedOnce:
    """Lets a tuple or frozenset hash, and compare with others of its object, without visiting its entries again."""

    kinds = kind = known_hash = None

    def __hash__(self) -> int:
        if self.known_hash is None:
            raise TypeError("a key holds a list, dict or set")
        return self.known_hash

    def __eq__(self, other: object) -> bool:
        if self.kinds is not None and self.kinds is getattr(other, "kinds", None):
            return self.kind == other.kind
        return super().__eq__(other)


_CACHED_HASH_TYPES = {
    plain: type(plain.__name__, (_HashedOnce, plain), {})
    for plain in (tuple, frozenset)
}


def _with_cached_hash(load_container: Callable) -> Callable:
    def load(unpickler: "_CarefulUnpickler") -> None:
        load_container(unpickler)
        plain = unpickler.stack[-1]
        unpickler.stack[-1] = container = _CACHED_HASH_TYPES[type(plain)](plain)
        with suppress(TypeError):
            container.known_hash = hash(plain)
            container.kinds, container.kind = (
                unpickler.kinds,
                unpickler.kinds.setdefault(plain, len(unpickler.kinds)),
            )

    return load


class _CarefulUnpickler(pickle._Unpickler):
    """The standard library's unpickler in Python, whose memo is a dict, with containers that are hashed once."""

    dispatch = {
        code: _with_cached_hash(load) if bytes([code]) in _HASHABLE_CONTAINERS else load
        for code, load in pickle._Unpickler.dispatch.items()
    }
    find_class = _PlainDataUnpickler.find_class

    def __init__(self, stream: BinaryIO):
        super().__init__(stream)
        self.kinds: dict[tuple | frozenset, int] = {}


def _build_safe_object_pattern() -> re.Pattern[bytes]:
    """Matches a whole object with short arguments and no tuples, many times faster than walking its opcodes."""
    special = (pickle.STOP, pickle.LONG_BINPUT, *_HASHABLE_CONTAINERS)

    def opcodes(argument_size: int) -> bytes:
        fitting = (
            code
            for code, size in _ARGUMENT_BYTES.items()
            if size == argument_size and code not in special
        )
        return b"[%b]" % re.escape(b"".join(fitting))

    def counted_bytes(count_size: int) -> bytes:
        return b"(?:%b)" % b"|".join(
            re.escape(n.to_bytes(count_size, "little")) + b".{%d}" % n
            for n in range(256)
        )

    steps = [
        opcodes(0) + b"++",
        opcodes(pickletools.TAKEN_FROM_ARGUMENT1) + counted_bytes(1),
        *(opcodes(size) + b".{%d}" % size for size in (1, 8, 2, 4)),
        opcodes(pickletools.TAKEN_FROM_ARGUMENT4U) + counted_bytes(4),
    ]
    return re.compile(
        b"(?:%b)*+%b" % (b"|".join(steps), re.escape(pickle.STOP)), re.DOTALL
    )


_SAFE_OBJECT_PATTERN = _build_safe_object_pattern()


def _skip_object(stream: BinaryIO, end_of_stream: int) -> bool:
    """Seek past one object without reading its values, and say whether loading it takes care."""
    code, n_opcodes, takes_care = None, 0, False
    while code != pickle.STOP:
        code, n_opcodes = stream.read(1), n_opcodes + 1
        size = _ARGUMENT_BYTES.get(code)
        if size is None:
            raise pickle.UnpicklingError(
                f"{code!r} is no opcode" if code else "the object is cut off"
            )
        if code in _UNSAFE_OPCODES:
            raise pickle.UnpicklingError("the payload names a class or function")
        takes_care = takes_care or code in _HASHABLE_CONTAINERS or code == pickle.PUT

        if code == pickle.LONG_BINPUT:
            takes_care |= int.from_bytes(stream.read(size), "little") > n_opcodes
        elif size == pickletools.UP_TO_NEWLINE:
            while stream.readline(_BLOCK_BYTES)[-1:] not in (b"\n", b""):
                continue
        elif size:
            n_bytes = (
                size
                if size > 0
                else int.from_bytes(stream.read(_COUNT_BYTES[size]), "little")
            )
            if n_bytes > end_of_stream - stream.tell():
                raise pickle.UnpicklingError("the object is cut off")
            stream.seek(n_bytes, io.SEEK_CUR)
    return takes_care


def _load_any_object(stream: BinaryIO, start: int, end_of_stream: int) -> StoredObject:
    stream.seek(start)
    unpickler = (
        _CarefulUnpickler
        if _skip_object(stream, end_of_stream)
        else _PlainDataUnpickler
    )
    n_bytes = stream.tell() - start
    stream.seek(start)
    payload = stream.read(n_bytes)
    return StoredObject(unpickler(io.BytesIO(payload)).load(), payload)


def load_plain(payload: bytes) -> Any:
    """The first object in the bytes. Raises unless it is complete and consists of plain containers and scalars."""
    if _SAFE_OBJECT_PATTERN.match(payload):
        return _PlainDataUnpickler(io.BytesIO(payload)).load()
    return _load_any_object(io.BytesIO(payload), 0, len(payload)).value


def read_objects(stream: BinaryIO, start: int, stop: int) -> Iterator[StoredObject]:
    """The objects that begin in ``[start, stop)`` of a stream, one at a time. An unreadable one is the last."""
    block = b""
    block_start = start
    end_of_stream = stream.seek(0, io.SEEK_END)
    while start < stop:
        if start >= block_start + len(block):
            stream.seek(start)
            block = stream.read(_BLOCK_BYTES)
            block_start = start
        try:
            if harmless := _SAFE_OBJECT_PATTERN.match(block, start - block_start):
                stored = StoredObject(
                    _PlainDataUnpickler(io.BytesIO(harmless[0])).load(), harmless[0]
                )
            else:
                stored = _load_any_object(stream, start, end_of_stream)
        except OSError:
            # The storage failed, not the object, so the task has to be tried again.
            raise
        except Exception as error:
            yield StoredObject(error=describe_error(error))
            return
        yield stored
        start += len(stored.payload)


def read_past_damage(stream: BinaryIO, start: int, stop: int) -> Iterator[StoredObject]:
    """Like :func:`read_objects`, but damage only lasts up to the next readable object that states its protocol."""
    while start < stop:
        for stored in read_objects(stream, start, stop):
            if stored.error:
                stored = stored._replace(
                    n_damaged_bytes=_find_next_readable_offset(stream, start + 1)
                    - start
                )
            yield stored
            start += stored.n_bytes


def _find_next_readable_offset(stream: BinaryIO, start: int) -> int:
    end_of_stream = stream.seek(0, io.SEEK_END)
    for block_start in range(start, end_of_stream, _BLOCK_BYTES):
        stream.seek(block_start)
        for mark in _PROTOCOL_HEADER_PATTERN.finditer(stream.read(_BLOCK_BYTES + 1)):
            try:
                _load_any_object(stream, block_start + mark.start(), end_of_stream)
            except OSError:
                raise
            except Exception:
                continue
            return block_start + mark.start()
    return end_of_stream


def get_string_field(value: Any, key: str) -> str | None:
    """The text that a dict holds under the key, else None. A lone surrogate, which UTF-8 lacks, becomes ``?``."""
    text = value.get(key) if type(value) is dict else None
    if type(text) is not str:
        return None
    return text if text.isascii() else text.encode(errors="replace").decode()


def describe_error(error: Exception) -> str:
    """The kind and message of an error, as text that UTF-8 can hold."""
    return f"{type(error).__name__}: {error}".encode(errors="replace").decode()
