"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every text is addressed by its SHA-256. The ledger records which rule versions have scanned each
blob and the offsets of their findings; it never stores the secrets themselves. A scan processes only the (blob, rule
version) pairs missing from the ledger, and joins the findings back to every path at which a blob occurs.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.texts import sanitise_text
from comptoir.operators.dedup import keep_first
from comptoir.operators.lookup import lookup
from comptoir.storage.merged import MergedTable
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Warehouse

_FINDINGS_TYPE = "array<struct<version: bigint, start: int, end: int>>"
_LEDGER_TABLE = MergedTable.append_only("scanned_blobs")


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a regex as secrets.

    Attributes:
        pattern: a regex valid in both Python and RE2. Character classes and case folding are ASCII-only.
        group: the capture group that contains the secret.
        least_length: the minimum secret length; matches with a shorter secret are dropped.
        whole_match: whether a finding spans the entire match, such as `token=` and its value, or only the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule's fields. Changing any field triggers a rescan of every blob for this rule only."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8],
            "big",
            signed=True,
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) code point offsets of each secret in the text, end exclusive."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.least_length:
                yield match.span() if self.whole_match else (start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        group=1,
        least_length=16,
    ),
    SecretRule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", 1),
    SecretRule(
        "service_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abpr]-[A-Za-z0-9-]{10,})"
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
)

# Reports cover the whole assignment, including its name. Redaction preserves the name, so it uses `DEFAULT_RULES`.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


class BlobLedger:
    """A record of scanned blobs, stored in a warehouse. Each scan's entries are committed atomically."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def entries(self) -> DataFrame:
        """Return one row per blob and scan that processed it: `blob`, the rule `versions` run, and their `findings`."""
        return _LEDGER_TABLE.read(self._warehouse.snapshot())

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        *,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Scan incrementally, update the ledger, and return each row's `path` columns, `blob` and `findings`.

        `path` identifies a version of a text, such as a file name and a revision; other columns are dropped. Each
        finding has `start`, `end` (code point offsets, end exclusive) and `kind`, sorted by start, then rule order.
        Null text is treated as empty. Duplicate rows and null paths are preserved; identical texts are scanned once.
        """
        hashed = versions.select(F.struct(*path), sanitise_text(text)).toDF(
            "path", "text"
        )
        hashed = hashed.withColumns(
            {"blob": content_hash("text"), "place": F.xxhash64("path")}
        )
        paths = materialize(hashed.drop("text"))
        with self._warehouse.release() as release:
            pending = (
                paths.groupBy("blob")
                .agg(F.min("place").alias("place"))
                .withColumn("versions", _rule_versions(rules))
            )
            if _LEDGER_TABLE.name in release:
                pending = _exclude_already_scanned(pending, _LEDGER_TABLE.read(release))
            # Read each blob from one path. Adding the path hash to the join key avoids skew from heavily duplicated blobs.
            unscanned = hashed.drop("path").join(
                materialize(pending), ["blob", "place"]
            )
            scanned = unscanned.select(
                "blob",
                "versions",
                _make_scan_udf(rules)("text", "versions").alias("findings"),
            )
            _LEDGER_TABLE.apply(release, keep_first(scanned, ["blob"], ["blob"]))
        with_findings = lookup(
            paths, materialize(_findings_by_blob(self.entries(), rules)), "blob"
        )
        return with_findings.select(
            "path.*", "blob", F.coalesce("findings", F.array()).alias("findings")
        )


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def redact_secrets(
    docs: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with `mark`, keeping all rows and columns. Overlapping or adjacent secrets are merged.

    If `length` is given, that column is updated to the character count of each redacted text. Rows without
    findings, including those with null text, are unchanged.
    """
    scanned = ledger.scan(
        docs.select(key, text).toDF("key", "text"), rules, path=["key"]
    ).filter("size(findings) > 0")
    doc_findings = scanned.select(F.xxhash64("key").alias("place"), "blob", "findings")
    rows = docs.select(
        F.struct("*"), F.xxhash64(key), content_hash(sanitise_text(text))
    ).toDF("row", "place", "blob")
    rows = rows.join(
        keep_first(doc_findings, ["place", "blob"], ["blob"]), ["place", "blob"], "left"
    )

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [spans and _mask_spans(content, spans, mark) for content, spans in pairs],
            pa.string(),
        )

    # Only texts with findings are sent to the Python worker.
    original = F.col("row")[text]
    redacted = mask_secrets(
        F.when(F.col("findings").isNotNull(), sanitise_text(original)), "findings"
    )
    row = F.col("row").withField(text, F.coalesce("changed", original))
    if length:
        row = row.withField(
            length, F.coalesce(F.length("changed"), F.col("row")[length])
        )
    return rows.withColumn("changed", redacted).select(row.alias("row")).select("row.*")


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _exclude_already_scanned(pending: DataFrame, entries: DataFrame) -> DataFrame:
    scanned = entries.groupBy("blob").agg(
        F.flatten(F.collect_list("versions")).alias("seen")
    )
    remaining = F.array_except("versions", F.coalesce("seen", F.array()))
    return (
        pending.join(scanned, "blob", "left")
        .withColumn("versions", remaining)
        .drop("seen")
        .filter("size(versions) > 0")
    )


def _make_scan_udf(rules: Sequence[SecretRule]) -> Callable[[str, str], Column]:
    rules_by_version = {rule.version: rule for rule in rules}
    finding_type = pa.struct(
        {"version": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    )

    @F.arrow_udf(_FINDINGS_TYPE)
    def scan_blobs(texts: pa.Array, pending_versions: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for version, rule in rules_by_version.items():
            rows = pending_versions.value_parent_indices().filter(
                pc.equal(pending_versions.flatten(), version)
            )
            # Prefilter with RE2: few texts match, and it is much faster than locating the matches in Python.
            for row in rows.filter(
                pc.match_substring_regex(texts.take(rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        return pa.array(findings, pa.list_(finding_type))

    return scan_blobs


def _findings_by_blob(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect the given rules' findings for each blob that has any. Findings from retired rules are ignored."""
    spans = entries.select("blob", F.inline("findings"))
    spans = spans.withColumn(
        "rule", F.array_position(_rule_versions(rules), F.col("version")).cast("int")
    ).filter("rule > 0")
    kind = F.get(
        F.lit([rule.kind for rule in rules]).cast("array<string>"), F.col("rule") - 1
    ).alias("kind")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", "end", kind)))
    return spans.groupBy("blob").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rule")).alias(
            "findings"
        )
    )


def _mask_spans(text: str, spans: list[dict], mark: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if not parts or span["start"] > cursor:
            parts += [text[cursor : span["start"]], mark]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
