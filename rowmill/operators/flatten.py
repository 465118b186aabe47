"""End-to-end pipeline from raw lines to flat rows: frame, parse, infer, explode, normalise, select."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowmill.errors import InvalidInputError
from rowmill.functions.batches import Document, map_documents
from rowmill.functions.documents import MAY_HAVE_NULL_AMONG_OBJECTS
from rowmill.functions.sql import SENTINEL, column, quoted
from rowmill.functions.stand_ins import ROWS, prune_unused_keys
from rowmill.functions.trees import as_json
from rowmill.operators.branch import BAD_ELEMENT_MESSAGE, ElementPolicy, branch_explode
from rowmill.operators.fanout import count_bad_elements
from rowmill.operators.framing import DEFAULT_LINE_FORMAT, LineFormat, framed_lines
from rowmill.operators.names import (
    deduplicate_names,
    select_by_position,
    with_origin_metadata,
)
from rowmill.operators.normalise import leaf_paths, normalise
from rowmill.operators.projection import (
    FieldList,
    build_column_name_filter,
    select_fields,
)
from rowmill.operators.records import only_records, records_or_fail, with_parsed_payload
from rowmill.plans.columns import RowPlan
from rowmill.plans.inference import PayloadProfile, profile_payloads
from rowmill.plans.layout import Layout
from rowmill.plans.reading import CORRUPT, SCALARS, SEAL
from rowmill.session import apply_load_settings

# An empty field list, for passes that only count rows.
ONLY_ARRAYS = ()

# Field of a stored struct column that holds the value when a record has a scalar, not an object.
SCALAR_FIELD = "_value"

_POLICIES = {
    "on_malformed": ("fail", "drop"),
    "on_bad_element": ("fail", "skip"),
    "on_missing": ("fail", "null", "omit"),
    "on_mixed": ("split", "text"),
    "on_clash": ("fail", "number"),
}


@dataclass(frozen=True)
class FlattenOptions:
    """Options for a load. The defaults reject invalid or ambiguous input.

    Attributes:
        prefix: prefix nested keys with their parent key, so ``items[]/sku`` becomes
            ``items_sku``. If disabled, keys with the same name share one column.
        normalise: flatten nested objects and explode their arrays as a cross product. If disabled,
            nested objects remain struct columns.
        schema: explicit payload schema, using the original key names. Disables inference; keys
            outside the schema are ignored.
        hints: a partial schema that sets the types of some paths while the rest is inferred.
        on_malformed: ``"drop"`` discards payloads that are not a single JSON object.
        on_bad_element: ``"skip"`` discards non-object elements of branching arrays.
        on_missing: ``"null"`` exposes hinted columns even if no row contains them. ``"omit"``
            filters a list of plain column names to those present in the rows, by exact match.
        on_mixed: ``"text"`` reads a path that mixes objects, arrays or scalars as JSON text.
            Otherwise each record is expanded according to its own type at that path.
        on_clash: ``"number"`` appends _2, _3, ... to names that collide case-insensitively.
            Otherwise selecting an ambiguous name is an error.
        root_keys: keys whose column is populated only from the root, so that an unprefixed element
            key with the same name cannot override it. Header fields are always protected this way.
        line_format: the separator and header fields of the input lines.
    """

    prefix: bool = True
    normalise: bool = True
    schema: StructType | str | None = None
    hints: StructType | str | None = None
    on_malformed: Literal["fail", "drop"] = "fail"
    on_bad_element: ElementPolicy = "fail"
    on_missing: Literal["fail", "null", "omit"] = "fail"
    on_mixed: Literal["split", "text"] = "split"
    on_clash: Literal["fail", "number"] = "fail"
    root_keys: tuple[str, ...] = ()
    line_format: LineFormat = DEFAULT_LINE_FORMAT

    def __post_init__(self) -> None:
        for name, choices in _POLICIES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if self.schema is not None and self.hints is not None:
            raise ValueError("give either a schema or hints for inference, not both")

    @property
    def is_strict(self) -> bool:
        """Whether invalid elements or missing columns fail the load, requiring strict profiling."""
        return "fail" in (self.on_bad_element, self.on_missing)

    def but(self, **overrides) -> FlattenOptions:
        """Return a copy with the given options overridden."""
        return replace(self, **overrides)


STRICT = FlattenOptions()
TOLERANT = FlattenOptions(
    on_malformed="drop", on_bad_element="skip", on_missing="null", on_clash="number"
)


def flatten_lines(
    lines_df: DataFrame,
    fields: FieldList = "*",
    options: FlattenOptions = STRICT,
    *,
    table: str = "flat_rows",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the ``line`` column into flat rows and select ``fields`` from them.

    Unframed lines are dropped. Header fields become columns and override root keys with the same
    name. The ``keep`` columns of ``lines_df`` are passed through. Expressions in ``fields`` can
    refer to the rows by the alias ``table``.

    Unless a schema is provided, this eagerly scans the input to infer its layout and raises a
    ``LoadError`` for anything the options reject. The result is lazy and requires no shuffle.
    With an explicit schema there is no upfront scan, and ``lines_df`` may be a streaming DataFrame.
    """
    framed_df = framed_lines(lines_df, options.line_format)
    return flatten_framed(framed_df, fields, options, table=table, keep=keep)


def flatten_dated(
    lines_df: DataFrame,
    fields: str = "*",
    options: FlattenOptions = STRICT,
    *,
    table: str = "flat_rows",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run ``flatten_lines`` across date partitions, exposing each row's ``folder`` as ``dt``."""
    # Pass the date through under a temporary name that cannot collide with a payload key.
    date_col = f"{SENTINEL}folder"
    dated_df = lines_df.withColumnRenamed("folder", date_col)
    projection = f"{fields}\n, {quoted(date_col)} AS dt"
    return flatten_lines(
        dated_df, projection, options, table=table, keep=[date_col, *keep]
    ).drop(date_col)


def flatten_framed(
    framed_df: DataFrame,
    fields: FieldList = "*",
    options: FlattenOptions = STRICT,
    *,
    table: str = "flat_rows",
    keep: Sequence[str] = (),
    census: PayloadProfile | None = None,
) -> DataFrame:
    """Flatten framed lines like ``flatten_lines``, reusing the profile in ``census`` if given."""
    df = flatten_unprojected(framed_df, fields, options, keep=keep, census=census)
    if options.on_missing == "omit" and not isinstance(fields, str):
        names = df.columns
        return select_by_position(
            df, [names.index(name) for name in fields if name in names]
        )
    return select_fields(df, fields, table)


def flatten_unprojected(
    framed_df: DataFrame,
    fields: FieldList,
    options: FlattenOptions,
    *,
    keep: Sequence[str] = (),
    census: PayloadProfile | None = None,
) -> DataFrame:
    """Return flat rows before projection, with at least the columns ``fields`` may reference."""
    if options.schema is not None:
        parsed_df = parse_by_plan(framed_df, plan_rows(None, options), options, fields)
        handle_malformed = (
            records_or_fail if options.on_malformed == "fail" else only_records
        )
        return expand_records(handle_malformed(parsed_df), options, keep)

    census = census or profile_payloads(framed_df, options.is_strict)
    if not census.is_complete:
        census = profile_payloads(
            _prune_payload_keys(framed_df, fields), options.is_strict
        )
    plan = plan_rows(census, options)
    _validate_input(framed_df, census, plan, options)
    df = expand_records(
        only_records(parse_by_plan(framed_df, plan, options, fields)), options, keep
    )
    if options.on_missing == "fail":
        referenced_cols = set(
            filter(build_column_name_filter(fields), df.columns[len(keep) :])
        )
        if missing := _find_absent_columns(
            referenced_cols, framed_df, census, plan, options
        ):
            indexed_cols = enumerate(df.columns)
            positions = [
                i for i, name in indexed_cols if i < len(keep) or name not in missing
            ]
            df = select_by_position(df, positions)
    return df


def plan_rows(census: PayloadProfile | None, options: FlattenOptions) -> RowPlan:
    """How a load with these options expands records. A declared schema needs no census."""
    layout = census.layout if options.schema is None else Layout.of(options.schema)
    if options.hints is not None:
        layout = layout.with_hints(
            Layout.of(options.hints), options.on_missing == "null"
        )
    if options.on_mixed == "text":
        layout = layout.rebuilt(
            lambda node: Layout.of(StringType()) if node.is_mixed else node
        )
    header = options.line_format.header
    is_inferred = options.schema is None
    return RowPlan(
        layout.without(header),
        options.prefix,
        header,
        options.root_keys,
        lists_trees=is_inferred,
        has_deep_records=is_inferred and census.has_deep_records,
    )


def parse_by_plan(
    framed_df: DataFrame,
    plan: RowPlan,
    options: FlattenOptions,
    fields: FieldList = "*",
) -> DataFrame:
    """Add the struct ``doc``, with the values ``fields`` may use and any that affect fan-out."""
    is_referenced = build_column_name_filter(fields)
    required_cols = {
        name
        for name, (_, layout) in plan.columns.items()
        if is_referenced(name) or options.normalise and layout.has_arrays()
    }
    if is_irregular := plan.is_irregular():
        expanded_payload = plan.listed_rows(required_cols, where=is_irregular)
        framed_df = framed_df.withColumn(
            "payload", F.coalesce(expanded_payload, "payload")
        )
    document = plan.document(
        required_cols, SCALARS if options.normalise else SCALAR_FIELD
    )
    parsed_df = with_parsed_payload(framed_df, document.sql)
    return parsed_df.withColumn("doc", F.col("doc").cast(document.data_type))


def expand_records(
    records_df: DataFrame, options: FlattenOptions, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand parsed records into rows of ``keep`` columns, header fields and payload columns.

    Column names may collide, which only matters if an ambiguous name is selected.
    """
    apply_load_settings(records_df.sparkSession)
    nested_df = records_df.select(
        *map(column, [*keep, *options.line_format.header]), "doc.*"
    )
    data_positions = [
        i for i, name in enumerate(nested_df.columns) if name not in (SEAL, CORRUPT)
    ]
    df = branch_explode(
        select_by_position(nested_df, data_positions),
        options.on_bad_element,
        carry=len(keep),
    )
    if options.normalise:
        paths = leaf_paths(df.schema, through_arrays=True)
        paths = [[field for field in path if field != SCALARS] for path in paths]
        df = normalise(df, ["_".join(path).replace(".", "_") for path in paths])
        df = with_origin_metadata(df, ["/".join(path) for path in paths])
    if options.on_clash == "number":
        # Payload keys must not collide with the date partition column either.
        df = df.toDF(*deduplicate_names(df.columns, taken={"dt"} - set(keep)))
    return df


def _prune_payload_keys(framed_df: DataFrame, fields: FieldList) -> DataFrame:
    """Drop payload keys that cannot affect ``fields``, such as IDs used as keys."""
    is_referenced = build_column_name_filter(fields)

    def prune_document(document: Document) -> str:
        return as_json(prune_unused_keys(document, is_referenced))

    payload = F.coalesce(map_documents(prune_document, "string"), "payload")
    return framed_df.withColumn("payload", payload)


def _validate_input(
    framed_df: DataFrame, census: PayloadProfile, plan: RowPlan, options: FlattenOptions
) -> None:
    """Raise ``InvalidInputError`` if the input contains anything the options reject."""
    if options.on_malformed == "fail" and census.malformed:
        raise InvalidInputError(f"malformed payloads: {census.malformed}")
    if options.on_bad_element != "fail":
        return
    if census.layout.without(options.line_format.header).has_bad_elements:
        raise InvalidInputError(BAD_ELEMENT_MESSAGE)
    if census.null_suspects:
        candidates_df = framed_df.filter(MAY_HAVE_NULL_AMONG_OBJECTS)
        if count_bad_elements(parse_by_plan(candidates_df, plan, options, ONLY_ARRAYS)):
            raise InvalidInputError(BAD_ELEMENT_MESSAGE)


def _find_absent_columns(
    names: set[str],
    framed_df: DataFrame,
    census: PayloadProfile,
    plan: RowPlan,
    options: FlattenOptions,
) -> set[str]:
    """Return the columns in ``names`` that occur only in branches that produce no rows.

    The payload profile rules this out for nearly every column. When it is inconclusive, an extra
    pass profiles the expanded rows.
    """
    header = set(options.line_format.header)
    observed = set(map(plan.flat_name, census.places)) | header
    confirmed = {plan.flat_name(path) for path in census.certain_places if path}
    unconfirmed = (
        (names & observed) - confirmed - (header if census.certain_places else set())
    )
    if not unconfirmed:
        return unconfirmed
    expanded_payload = plan.listed_rows(
        set(filter(build_column_name_filter(list(unconfirmed)), plan.columns))
    )
    paths = profile_payloads(
        framed_df.select(expanded_payload.alias("payload")), fold=False
    ).places
    present = set(map(plan.flat_name, paths))
    has_rows = "OBJECT" in paths.get((ROWS, None), ())
    return unconfirmed - present - (header if has_rows else set())
