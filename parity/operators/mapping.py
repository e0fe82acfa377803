"""Mapping-driven transformation: derive the expected target from the source.

A mapping ("source to target") declares, per target column, how it is made from the
source: ``Direct`` (copy), ``Derived`` (a Spark SQL expression over the source row),
``Lookup`` (left join a lookup table on one source column and return an expression of
the lookup row), ``Autogenerated`` (a target-only audit column, not compared) or
``Excluded`` (a source-only column, not compared). The mapping also declares the
schema of each layer (source, stage, target).

Per column the order is: expression or lookup, trim (when the mapping trims strings
and the target is a string), cast to the declared target type (``try_cast``, so one
bad value becomes NULL instead of failing the run), then upper or lower case. Source
rows NULL in a column flagged ``filteroutnulls`` are dropped before anything else.

The rule and column tables are small specifications, one row per column; they are
collected to build the plan. The data itself never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.columns import col, quote, resolve, sql_literal
from parity.functions.types import declared_type, sized_type_text

DIRECT, DERIVED, LOOKUP, AUTOGENERATED, EXCLUDED = "direct", "derived", "lookup", "autogenerated", "excluded"


@dataclass
class Rule:
    rule_id: int
    source_column: str | None
    target_column: str | None
    kind: str
    expression: str | None = None
    lookup_table: str | None = None
    lookup_join_column: str | None = None
    lookup_return: str | None = None
    filter_nulls: bool = False
    convert_case: str | None = None


@dataclass
class DeclaredColumn:
    name: str
    datatype: str
    length: str = ""
    scale: str = ""
    primary_key: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return declared_type(self.datatype, self.length, self.scale)


@dataclass
class Mapping:
    """A parsed mapping: its rules in rule order and the declared schema of each layer."""

    mapping_id: str
    rules: list[Rule]
    layers: dict[str, list[DeclaredColumn]] = field(default_factory=dict)
    trim_strings: bool = False
    default_case: str | None = None
    #: Names that source columns have in the layer read, where they differ from the rules' names.
    source_names: dict[str, str] = field(default_factory=dict)

    def declared(self, layer: str, name: str | None) -> DeclaredColumn | None:
        if name is None:
            return None
        for c in self.layers.get(layer, []):
            if c.name.lower() == name.lower():
                return c
        return None

    def primary_keys(self, layer: str = "target") -> list[str]:
        return [c.name for c in self.layers.get(layer, []) if c.primary_key]

    @property
    def source_layer(self) -> str:
        return "source" if self.layers.get("source") else "stage"

    @property
    def compared_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.kind not in (AUTOGENERATED, EXCLUDED)]

    def without(self, source_columns=(), target_columns=()) -> "Mapping":
        """The mapping without the rules that fill or copy the named columns."""
        s, t = {c.lower() for c in source_columns}, {c.lower() for c in target_columns}
        kept = [r for r in self.rules if (r.target_column or "").lower() not in t and not (r.kind == DIRECT and (r.source_column or "").lower() in s)]
        return replace(self, rules=kept)

    def validate(self, target_layer: str = "target") -> None:
        """Reject undeclared target columns and unknown type names."""
        for layer in self.layers.values():
            for c in layer:
                c.spark_type
        missing = [r.target_column for r in self.compared_rules if self.declared(target_layer, r.target_column) is None]
        if missing:
            raise ValueError(f"mapping {self.mapping_id}: target column(s) {missing} are not declared in layer {target_layer!r}")
        for r in self.rules:
            if r.kind == DERIVED and not r.expression:
                raise ValueError(f"mapping {self.mapping_id}: derived rule {r.rule_id} has no expression")
            if r.kind == LOOKUP and not (r.lookup_table and r.lookup_join_column and r.lookup_return and r.source_column):
                raise ValueError(f"mapping {self.mapping_id}: lookup rule {r.rule_id} is incomplete")


def _flag(v) -> bool:
    return str(v or "").strip().upper() == "Y"


def _text(v) -> str | None:
    return None if v is None or str(v).strip() == "" else str(v).strip()


def load_mapping(rules: DataFrame, columns: DataFrame, mapping_id: str) -> Mapping:
    """Parse one mapping out of the rule and column specification tables.

    An optional column ``default_case`` (U or L, the same on all rules of a mapping) re-cases the text
    columns whose rule has no ``convertcase`` of its own.
    """
    rule_rows = sorted(rules.where(F.col("mapping_id") == mapping_id).collect(), key=lambda r: r["rule_id"])
    if not rule_rows:
        raise ValueError(f"mapping {mapping_id!r} has no rules")
    parsed = [
        Rule(
            rule_id=int(r["rule_id"]),
            source_column=_text(r["srccolumnname"]),
            target_column=_text(r["tgtcolumnname"]),
            kind=str(r["transformationtype"]).strip().lower(),
            expression=_text(r["selectsqlexpression"]),
            lookup_table=_text(r["lookuptablename"]),
            lookup_join_column=_text(r["lookupjoincolumnname"]),
            lookup_return=_text(r["lookupreturnexpression"]),
            filter_nulls=_flag(r["filteroutnulls"]),
            convert_case=(_text(r["convertcase"]) or "").upper() or None,
        )
        for r in rule_rows
    ]
    for r in parsed:
        # A direct copy names its column once when the name does not change.
        if r.kind == DIRECT:
            r.source_column = r.source_column or r.target_column
            r.target_column = r.target_column or r.source_column
    unknown = {r.kind for r in parsed} - {DIRECT, DERIVED, LOOKUP, AUTOGENERATED, EXCLUDED}
    if unknown:
        raise ValueError(f"mapping {mapping_id}: unknown transformation type(s) {sorted(unknown)}")
    layers: dict[str, list[DeclaredColumn]] = {}
    for r in columns.where(F.col("mapping_id") == mapping_id).collect():
        layers.setdefault(str(r["tabletype"]).strip().lower(), []).append(
            DeclaredColumn(
                name=str(r["columnname"]),
                datatype=str(r["datatype"]),
                length=str(r["length"] or "").strip(),
                scale=str(r["scale"] or "").strip(),
                primary_key=_flag(r["primarykey"]),
            )
        )
    cases = {(_text(r["default_case"]) or "").upper() for r in rule_rows} - {""} if "default_case" in rules.columns else set()
    if len(cases) > 1 or cases - {"U", "L"}:
        raise ValueError(f"mapping {mapping_id}: default_case must be U or L on every rule, not {sorted(cases)}")
    return Mapping(mapping_id, parsed, layers, trim_strings=any(_flag(r["trim_strings"]) for r in rule_rows), default_case=next(iter(cases), None))


def copying_mapping(mapping_id: str, source: DataFrame, renamed: dict[str, str], keys: list[str]) -> Mapping:
    """A mapping into the stage that copies every column of ``source``, some under another name."""
    names = [(f.name, renamed.get(f.name, f.name), f.dataType) for f in source.schema.fields]
    rules = [Rule(i, old, new, DIRECT) for i, (old, new, _) in enumerate(names, 1)]
    declared = [DeclaredColumn(new, dtype.simpleString(), primary_key=old in keys) for old, new, dtype in names]
    return Mapping(mapping_id, rules, {"stage": declared})


def map_resolve_types(rules: DataFrame, columns: DataFrame) -> DataFrame:
    """Attach declared source and target types to every rule, as joins of the spec tables.

    The source layer of a mapping is ``source`` when it declares one, else ``stage``;
    the target layer is ``target``. Names match ignoring case; undeclared columns get
    NULL types. Columns: rule_id, mapping_id, source_column, target_column, source_type,
    target_type.
    """
    typed = columns.select(
        "mapping_id",
        F.lower("tabletype").alias("layer"),
        F.lower("columnname").alias("name"),
        F.when(F.trim("length") == "", F.lower(F.trim("datatype")))
        .when(F.trim("scale") == "", F.concat(F.lower(F.trim("datatype")), F.lit("("), F.trim("length"), F.lit(")")))
        .otherwise(F.concat(F.lower(F.trim("datatype")), F.lit("("), F.trim("length"), F.lit(","), F.trim("scale"), F.lit(")")))
        .alias("type_text"),
    )
    source_layer = (
        columns.groupBy("mapping_id")
        .agg(F.max((F.lower("tabletype") == "source").cast("int")).alias("has_source"))
        .select("mapping_id", F.when(F.col("has_source") == 1, F.lit("source")).otherwise(F.lit("stage")).alias("src_layer"))
    )
    r = rules.join(source_layer, "mapping_id", "left").alias("r")
    s = typed.alias("s")
    t = typed.alias("t")
    out = r.join(
        s,
        (F.col("s.mapping_id") == F.col("r.mapping_id"))
        & (F.col("s.layer") == F.col("r.src_layer"))
        & (F.col("s.name") == F.lower(F.col("r.srccolumnname"))),
        "left",
    ).join(
        t,
        (F.col("t.mapping_id") == F.col("r.mapping_id"))
        & (F.col("t.layer") == F.lit("target"))
        & (F.col("t.name") == F.lower(F.col("r.tgtcolumnname"))),
        "left",
    )
    return out.select(
        F.col("r.rule_id").cast("int").alias("rule_id"),
        F.col("r.mapping_id").alias("mapping_id"),
        F.col("r.srccolumnname").alias("source_column"),
        F.col("r.tgtcolumnname").alias("target_column"),
        F.col("s.type_text").alias("source_type"),
        F.col("t.type_text").alias("target_type"),
    )


def declared_type_for(name: str, length: str = "", scale: str = "") -> T.DataType:
    """The Spark type of a declared type name (see :func:`parity.functions.types.declared_type`)."""
    return declared_type(name, length, scale)


def typed_text(c: Column, dtype: T.DataType) -> Column:
    """Text cast to ``dtype``; '' and text that does not parse become NULL, never an error.

    Dates must be ISO ``yyyy-mm-dd``; integers must be whole numbers and decimals use a
    decimal point, so 'N/A', DD/MM/YYYY and decimal commas give NULL.
    """
    c = F.when(c != "", c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast(dtype))
    return c.try_cast(dtype)


# Text a landed date must match before it is cast: ISO year-month-day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def typed_text_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text of :func:`typed_text` for the (already trimmed) text expression ``expr``."""
    present = f"NULLIF({expr}, '')"
    if isinstance(dtype, T.StringType):
        return present
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN {expr} RLIKE {sql_literal(ISO_DATE_PATTERN)} THEN TRY_CAST({expr} AS DATE) END"
    return f"TRY_CAST({present} AS {dtype.simpleString()})"


def _cast_sql(expr: str, s_type: T.DataType, t_type: T.DataType, text_source: bool) -> str:
    if text_source and isinstance(s_type, T.StringType):
        return typed_text_sql(expr, t_type)
    if s_type == t_type:
        return expr
    return f"TRY_CAST({expr} AS {t_type.simpleString()})"


def expected_target(
    source: DataFrame,
    mapping: Mapping,
    lookups: dict[str, DataFrame] | None = None,
    target_layer: str = "target",
    text_source: bool = False,
) -> DataFrame:
    """The rows the target should hold, computed from the source by the mapping.

    ``lookups`` maps lookup table names to DataFrames. Identical lookup joins (same
    table, join column and source column) are made once and shared by their rules.
    ``text_source`` treats the source as landed text: '' counts as missing and casts
    accept only well-formed text (see :func:`typed_text`). Values are filtered, trimmed,
    cast and re-cased only on their way into the target layer; other layers hold them as
    they came.
    Output columns: the target names of all non-autogenerated, non-excluded rules, in
    rule order.
    """
    mapping.validate(target_layer)
    lookups = lookups or {}
    source = source.withColumnsRenamed({there: name for name, there in mapping.source_names.items()})
    src_cols = source.columns
    src_types = {f.name: f.dataType for f in source.schema.fields}
    rules = mapping.compared_rules

    df = source
    cleaned = target_layer == "target"
    for r in mapping.rules:
        if cleaned and r.filter_nulls and r.source_column:
            name = resolve(src_cols, r.source_column)
            if name is None:
                raise ValueError(f"null filter column {r.source_column!r} is missing from the source")
            df = df.where(col(name).isNotNull())

    joins: dict[tuple[str, str, str], int] = {}
    base_cols: list[Column] = []
    for i, r in enumerate(rules):
        if r.kind == DIRECT:
            name = resolve(src_cols, r.source_column or "")
            if name is None:
                raise ValueError(f"rule {r.rule_id}: source column {r.source_column!r} is missing")
            base_cols.append(col(name).alias(f"__e{i}"))
        elif r.kind == DERIVED:
            base_cols.append(F.expr(r.expression).alias(f"__e{i}"))
        elif r.kind == LOOKUP:
            name = resolve(src_cols, r.source_column)
            if name is None:
                raise ValueError(f"rule {r.rule_id}: source column {r.source_column!r} is missing")
            signature = (r.lookup_table.lower(), r.lookup_join_column.lower(), name)
            if signature not in joins:
                joins[signature] = len(joins)
                base_cols.append(col(name).alias(f"__j{joins[signature]}"))
    df = df.select(*base_cols)

    for (table, join_col, source_name), j in joins.items():
        matches = [k for k in lookups if k.lower() == table]
        if not matches:
            raise ValueError(f"lookup table {table!r} was not supplied")
        lk = lookups[matches[0]]
        lk_join = resolve(lk.columns, join_col)
        if lk_join is None:
            raise ValueError(f"lookup table {table!r} has no column {join_col!r}")
        returns = [
            F.expr(r.lookup_return).alias(f"__e{i}")
            for i, r in enumerate(rules)
            if r.kind == LOOKUP and (r.lookup_table.lower(), r.lookup_join_column.lower(), resolve(src_cols, r.source_column)) == (table, join_col, source_name)
        ]
        right = lk.select(col(lk_join).alias(f"__lk{j}"), *returns)
        df = df.join(right, F.col(f"__j{j}") == F.col(f"__lk{j}"), "left")

    types = {f.name: f.dataType for f in df.schema.fields}
    if not cleaned:
        return df.selectExpr(*[f"__e{i} AS {quote(r.target_column)}" for i, r in enumerate(rules)])
    out = []
    for i, r in enumerate(rules):
        t_type = mapping.declared(target_layer, r.target_column).spark_type
        s_type = src_types[resolve(src_cols, r.source_column)] if r.kind == DIRECT else types[f"__e{i}"]
        c = f"__e{i}"
        if mapping.trim_strings and isinstance(s_type, T.StringType) and (isinstance(t_type, T.StringType) or text_source):
            c = f"trim({c})"
        c = _cast_sql(c, s_type, t_type, text_source)
        case = r.convert_case or mapping.default_case
        if case in ("U", "L") and isinstance(t_type, T.StringType):
            c = f"{'upper' if case == 'U' else 'lower'}({c})"
        out.append(f"{c} AS {quote(r.target_column)}")
    return df.selectExpr(*out)


def map_target_projection(target: DataFrame, mapping: Mapping) -> DataFrame:
    """The actual target narrowed to the compared columns, in rule order, values unchanged."""
    names = []
    for r in mapping.compared_rules:
        name = resolve(target.columns, r.target_column)
        if name is None:
            raise ValueError(f"target lacks mapped column {r.target_column!r}")
        names.append(name)
    return target.select(*[col(n) for n in names])


def expected_definition(mapping: Mapping, target_layer: str = "target") -> list[dict]:
    """A readable record of how each expected column is built, kept as audit evidence."""
    out = []
    for r in mapping.compared_rules:
        decl = mapping.declared(target_layer, r.target_column)
        if r.kind == DIRECT:
            how = r.source_column
        elif r.kind == DERIVED:
            how = r.expression
        else:
            how = f"LEFT JOIN {r.lookup_table} ON {r.lookup_join_column} = {r.source_column} RETURN {r.lookup_return}"
        out.append(
            {
                "rule_id": r.rule_id,
                "target_column": r.target_column,
                "kind": r.kind,
                "definition": how,
                "trim": mapping.trim_strings,
                "target_type": sized_type_text(decl.datatype, decl.length, decl.scale) if decl else None,
                "convert_case": r.convert_case,
                "filter_nulls": r.filter_nulls,
            }
        )
    return out


def typed_landing(
    landed: DataFrame, mapping: Mapping, target_layer: str = "target", keep: list[str] = (), convert_case: bool = False
) -> DataFrame:
    """Landed text typed under the declared target types, keeping every landed row.

    Each mapped column is trimmed of spaces and cast (see :func:`typed_text`). String
    values keep their case unless ``convert_case`` applies the mapping's case rules.
    ``keep`` columns pass through unchanged.
    """
    mapping.validate(target_layer)
    cols = []
    for r in mapping.compared_rules:
        name = resolve(landed.columns, r.source_column or r.target_column)
        t_type = mapping.declared(target_layer, r.target_column).spark_type
        c = typed_text_sql(f"trim({quote(name)})", t_type)
        case = r.convert_case or mapping.default_case
        if convert_case and case in ("U", "L") and isinstance(t_type, T.StringType):
            c = f"{'upper' if case == 'U' else 'lower'}({c})"
        cols.append(f"{c} AS {quote(r.target_column)}")
    return landed.selectExpr(*cols, *[quote(k) for k in keep])


def unparseable_flags(landed: DataFrame, mapping: Mapping, target_layer: str = "target") -> list[tuple[str, Column]]:
    """Per mapped column, a flag that is true when a present value fails its declared cast.

    A value is present when it is neither NULL nor '' after trimming spaces.
    """
    out = []
    for r in mapping.compared_rules:
        name = resolve(landed.columns, r.source_column or r.target_column)
        t_type = mapping.declared(target_layer, r.target_column).spark_type
        trimmed = f"trim({quote(name)})"
        flag = f"(NULLIF({trimmed}, '') IS NOT NULL AND {typed_text_sql(trimmed, t_type)} IS NULL)"
        out.append((r.target_column, F.expr(flag)))
    return out
