"""Parsing and validation of pipe-delimited records with positional fields, and quarantining of malformed ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.conditions import matching_condition_names
from tillroll.functions.fields import build_safe_cast_sql

RECORD = "record_text"
REASON = "reason"
TOO_FEW_FIELDS = "short"
QUARANTINE_COLUMNS = ("file_name", RECORD, REASON)

# Parsing all fields in one step would generate code too large for the JVM to JIT-compile, halving throughput.
_FIELDS_PER_STEP = 5


@dataclass(frozen=True)
class RecordLayout:
    """A record format without quoting or escaping. Empty fields are null, and extra trailing fields are ignored.

    Attributes:
        schema: the fields in positional order.
        labels: the label used in rejection reasons for each field that the reports depend on.
    """

    schema: StructType
    labels: Mapping[str, str]

    def parse(self, records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `columns` as typed values (null if malformed) and the raw `fields` array, split only as far as needed."""
        cast_exprs = [
            f"{build_safe_cast_sql(self._raw(name), self.schema[name].dataType)} AS {name}"
            for name in columns
        ]
        parsed_df = records_df.withColumn(
            "fields", F.split(RECORD, r"\|", self._fields_through(columns) + 1)
        )
        for offset in range(0, len(cast_exprs), _FIELDS_PER_STEP):
            parsed_df = with_columns_evaluated_once(
                parsed_df, *cast_exprs[offset : offset + _FIELDS_PER_STEP]
            )
        return parsed_df

    def unreadable(self, *columns: str) -> Column:
        """Return a predicate that is true if any of the parsed `columns` is malformed or missing from a short record."""
        return F.expr(
            " OR ".join(
                f"({name} IS NULL AND {self._raw(name)} IS DISTINCT FROM '')"
                for name in columns
            )
        )

    def screen(
        self,
        records_df: DataFrame,
        validated_columns: Sequence[str],
        required: Sequence[str] = (),
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Parse and validate records, adding a rejection `reason` that is null for valid records.

        The reason includes `short` if a record ends before one of `validated_columns`, and lists each such field
        that is malformed, or `required` but empty. The fields in `also` are parsed without validation.
        """
        error_conditions = {
            TOO_FEW_FIELDS: F.size("fields") < self._fields_through(validated_columns)
        }
        for name in validated_columns:
            presence_check = "IS NOT NULL" if name in required else "<> ''"
            error_conditions[self.labels[name]] = F.expr(
                f"{name} IS NULL AND {self._raw(name)} {presence_check}"
            )
        parsed_df = self.parse(
            records_df, list(dict.fromkeys([*validated_columns, *also]))
        )
        return parsed_df.withColumn(REASON, matching_condition_names(error_conditions))

    def render(self) -> Column:
        """Return an expression that serializes a typed row as a record, with a pipe after each field."""
        return F.expr(
            "concat("
            + ", ".join(
                f"ifnull(string({name}), ''), '|'" for name in self.schema.names
            )
            + ")"
        )

    def _fields_through(self, columns: Sequence[str]) -> int:
        return max(map(self.schema.names.index, columns), default=0) + 1

    def _raw(self, column: str) -> str:
        return f"get(fields, {self.schema.names.index(column)})"


class MalformedRecordError(ValueError):
    """Raised when the raw text contains a record that the job needs but cannot parse."""


def with_columns_evaluated_once(df: DataFrame, *named_expressions: str) -> DataFrame:
    """Add columns through a generator so that Spark does not inline their expressions into every downstream filter."""
    return df.selectExpr("*", f"inline(array(struct({', '.join(named_expressions)})))")


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter(F.col(REASON).isNull())


def get_rejected_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected records as quarantine rows: file name, record text, reason and any `extra_columns`."""
    return validated_df.filter(F.col(REASON).isNotNull()).select(
        *QUARANTINE_COLUMNS, *extra_columns
    )


def require_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return all records, with a lazy assertion that fails any action on the first invalid record it reads."""
    message = F.format_string("Unreadable record in %s: %s (%s)", *QUARANTINE_COLUMNS)
    return validated_df.filter(F.assert_true(F.col(REASON).isNull(), message).isNull())


def fail_if_quarantined(quarantine_df: DataFrame) -> None:
    """Raise `MalformedRecordError` with a sample record if `quarantine_df` is not empty."""
    sample = quarantine_df.first()
    if sample is not None:
        raise MalformedRecordError(
            f"Unreadable record in {sample.file_name}: {sample[RECORD]} ({sample[REASON]})"
        )
