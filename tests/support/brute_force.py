"""Row-by-row reference implementations of the format and lookup rules that share no code with the library."""

import hashlib
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from fractions import Fraction

EPOCH = datetime(1970, 1, 1)

KEYS = {
    "envelope": "schema payload",
    "payload": "patch filter op updateDescription after source ts_ms transaction",
    "source": "ord rs h txnNumber stxnid collection version lsid sequence connector name tord ts_ms snapshot db",
    "descriptor": "name optional type fields",
    "field": "field name optional type version fields items default parameters",
    "items": "optional type name fields",
    "parameters": "allowed",
}


@dataclass(frozen=True)
class JsonNumber:
    spelling: str


def _reject_json_constant(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_json_constant
)


def to_compact_json(value) -> str:
    if isinstance(value, JsonNumber):
        return value.spelling
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{to_compact_json(key)}:{to_compact_json(child)}"
            for key, child in value.items()
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(to_compact_json, value))
    return json.dumps(value, ensure_ascii=False)


def canonicalize_json(text: str) -> str:
    """Return a canonical form so that equivalent JSON texts compare equal."""
    value = json.loads(text, parse_int=Fraction, parse_float=Fraction)
    return json.dumps(
        value, sort_keys=True, default=lambda number: ["number", str(number)]
    )


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = _DECODER.decode(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


@dataclass
class ValidationResult:
    written: dict | None = None
    decoded: dict | None = None
    unknown_keys: set = field(default_factory=set)
    has_bad_type: bool = False

    @property
    def reason(self) -> str | None:
        if self.written is None:
            return "malformed"
        if self.unknown_keys:
            return "unknown_field"
        if self.has_bad_type:
            return "bad_type"
        return (
            None
            if self.decoded["payload"] and self.decoded["payload"]["source"]
            else "missing_field"
        )

    def flat(self) -> dict:
        payload = self.decoded["payload"]
        source = payload["source"]
        update_description = payload["updateDescription"]
        return {
            **{
                key: source[key]
                for key in (
                    "connector",
                    "rs",
                    "db",
                    "ord",
                    "h",
                    "tord",
                    "stxnid",
                    "lsid",
                )
            },
            **{f"{key}_doc": payload[key] for key in ("after", "patch", "filter")},
            "op": payload["op"],
            "ts_ms": payload["ts_ms"],
            "txn": payload["transaction"],
            "update_description": (
                None
                if update_description is None
                else to_compact_json(update_description)
            ),
            "connector_version": source["version"],
            "origin": source["name"],
            "coll": source["collection"],
            "source_ts_ms": source["ts_ms"],
            "is_snapshot": source["snapshot"],
            "txn_number": source["txnNumber"],
            "seq": source["sequence"],
            "descriptor": self.decoded["schema"],
        }

    def read_object(self, kind: str, value):
        if not isinstance(value, dict):
            return self._misfit(value)
        allowed_keys = KEYS[kind].split()
        self.unknown_keys |= {(kind, key) for key in value if key not in allowed_keys}
        return {
            key: self._read_member(kind, key, value.get(key)) for key in allowed_keys
        }

    def _read_member(self, kind: str, key: str, value):
        if key == "schema" or key in ("payload", "source", "items", "parameters"):
            return self.read_object("descriptor" if key == "schema" else key, value)
        if key == "fields":
            if not isinstance(value, list):
                return self._misfit(value)
            return [
                self.read_object("field", item) for item in value if item is not None
            ]
        if key in ("ord", "ts_ms") or (kind, key) == ("field", "version"):
            return self._read_whole_number(value, 64 if key == "ts_ms" else 32)
        if key in ("optional", "snapshot"):
            if (
                value is True
                or value == "true"
                or (key == "snapshot" and value in ("last", "incremental"))
            ):
                return True
            if (
                value is False
                or value == "false"
                or (key == "optional" and value is None)
            ):
                return False
            return self._misfit(value)
        if key == "updateDescription" or isinstance(value, str):
            return value
        if isinstance(value, (JsonNumber, bool)) or (
            key == "transaction" and isinstance(value, dict)
        ):
            return to_compact_json(value)
        return self._misfit(value)

    def _read_whole_number(self, value, bits: int):
        if isinstance(value, JsonNumber) or (
            isinstance(value, str) and re.fullmatch(r"-?\d+", value, re.ASCII)
        ):
            literal = getattr(value, "spelling", value)
            integer = int(Fraction(literal)) if abs(float(literal)) < 1e20 else 2**64
            if integer in range(-(2 ** (bits - 1)), 2 ** (bits - 1)):
                return integer
        return self._misfit(value) or 0

    def _misfit(self, value) -> None:
        self.has_bad_type |= value is not None


def validate_line(line: str) -> ValidationResult:
    try:
        parsed, _ = _DECODER.raw_decode(line.lstrip(" \t\r\n"))
    except ValueError:
        return ValidationResult()
    result = ValidationResult(parsed if isinstance(parsed, dict) else None)
    result.decoded = result.read_object("envelope", result.written)
    return result


def walk_fields(descriptor: dict) -> Iterator[tuple[str, int, dict]]:
    stack = [("", 1, node) for node in descriptor["fields"] or []]
    while stack:
        prefix, depth, node = stack.pop()
        path = prefix + (node["field"] or "")
        yield path, depth, node
        stack += [(path + ".", depth + 1, child) for child in node["fields"] or []]
        stack += [
            (path + "[].", depth + 1, child)
            for child in (node["items"] or {}).get("fields") or []
        ]


def parse_lake_file(file_name: str, content: bytes) -> list[str] | None:
    """Return the JSON envelopes in a lake file, or ``None`` if the file is unreadable."""
    if not content or not is_visible(file_name):
        return None
    decompressed, envelopes = b"", []
    try:
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            decompressed += decompressor.decompress(content)
            content = decompressor.unused_data
            if not decompressor.eof:
                return None
        remaining = decompressed.decode()
        while remaining := remaining.lstrip(" \t\r\n"):
            end = _DECODER.raw_decode(remaining)[1]
            envelopes.append(remaining[:end])
            remaining = remaining[end:]
    except (zlib.error, ValueError):
        return None
    return None if any(validate_line(text).reason for text in envelopes) else envelopes


def simulate_lookup(
    event: dict,
    replies: dict,
    deadline_ms: float,
    prior_attempts: int = 0,
    accept_any_status: bool = False,
) -> dict:
    """Simulate one lookup with retries, given ``service_replies`` keyed by event ID and attempt."""
    elapsed_ms, backoff_ms, statuses = 0, 1000, []
    while True:
        attempt = prior_attempts + len(statuses) + 1
        default_reply = {
            "status": 200,
            "body": expected_token(event["after_doc"]),
            "latency_ms": 50,
        }
        reply = replies.get((event["event_id"], attempt), default_reply)
        status = reply["status"]
        statuses.append(status)
        elapsed_ms += reply["latency_ms"]
        result = {
            "attempts": attempt,
            "statuses": statuses,
            "outcome": "expired",
            "after_doc": None,
        }
        if elapsed_ms <= deadline_ms and status is not None:
            if accept_any_status or status // 100 == 2:
                return {**result, "outcome": "ok", "after_doc": reply["body"] or ""}
            if status not in (408, 429) and status // 100 != 5:
                return {**result, "outcome": "rejected"}
        elapsed_ms = elapsed_ms + backoff_ms
        backoff_ms = min(backoff_ms * 6 // 5, 300_000)
        if elapsed_ms > deadline_ms:
            return result


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_token(text: str | None) -> str | None:
    return None if text is None else '{"token":"%s"}' % sha256_hex(text)


def masked(row: dict) -> dict:
    return {**row, "after_doc": expected_token(row["after_doc"])}


def size(text: str | None) -> int | None:
    return None if text is None else len(text.encode())


def is_visible(path: str) -> bool:
    return not any(segment.startswith((".", "_")) for segment in path.split("/"))


def hour_folder(ts: datetime) -> str:
    return f"year={ts.year:04}/month={ts.month:02}/day={ts.day:02}/hour={ts.hour:02}"


def from_epoch_ms(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def percentile(values: list[int], percent: int) -> int:
    return sorted(values)[-(-len(values) * percent // 100) - 1]


def group_rows(rows: Iterable[dict], *keys: str) -> list[tuple[dict, list[dict]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, values)), members) for values, members in groups.items()]
