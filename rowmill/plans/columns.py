"""Deriving branch-row columns, and the typed document they are read from, from a layout."""

from __future__ import annotations

from collections.abc import Iterator, Set
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column

from rowmill.functions.batches import Document, map_documents
from rowmill.functions.documents import is_too_deep
from rowmill.functions.sql import SENTINEL, any_of, bind, to_ddl
from rowmill.functions.stand_ins import (
    COLUMN_MARKER,
    DEEP_MARKER,
    FOLDED,
    ROWS,
    to_row_list,
)
from rowmill.plans.layout import Layout, PathSteps, prefixed
from rowmill.plans.reading import (
    CORRUPT,
    SCALARS,
    SEAL,
    Route,
    TypedExpr,
    any_match_sql,
    read_payload,
)
from rowmill.plans.types import rename_fields_by_position, rename_fields

# Beyond this many nested arrays, planning an explode per level costs more than it saves.
_MAX_EXPLODE_DEPTH = 6


@dataclass(frozen=True)
class RowPlan:
    """A plan for flattening records into rows.

    A record is irregular if it is nested too deeply for Spark's types, or if it is a tree: it has
    many levels of arrays, or prefixed names that recur at a deeper level. In that case an explicit
    null overrides an ancestor's value, which a struct cannot represent. Only irregular records are
    first rewritten as lists of rows.

    Attributes:
        layout: the payload paths to read.
        prefix: whether nested keys are prefixed with their parent's key.
        header: the column names populated from the line header, never from the payload.
        root_keys: the column names populated only from the root object.
        lists_trees: whether trees are treated as irregular.
        has_deep_records: whether some payloads are nested deeper than the layout describes.
    """

    layout: Layout
    prefix: bool = True
    header: tuple[str, ...] = ()
    root_keys: tuple[str, ...] = ()
    lists_trees: bool = False
    has_deep_records: bool = False

    def name(self, parent_key: str, key: str) -> str:
        return prefixed(parent_key, key) if self.prefix else key

    @cached_property
    def columns(self) -> dict[str, tuple[str, Layout]]:
        """A mapping from each branch-row column name to its source key and layout.

        Keys on different branches can have the same name. They share a column, and their layouts
        are merged so that no value is lost to a narrower type.
        """
        columns: dict[str, tuple[str, Layout]] = {}
        for _, parent_key, layout in self.layout.branch_objects():
            for key, name in self._cells(parent_key, layout).items():
                first_key, existing_layout = columns.get(name, (key, Layout()))
                columns[name] = first_key, existing_layout.merged(
                    layout.members[key].without_arrays()
                )
        return columns

    def flat_name(self, steps: PathSteps) -> str:
        """Return the flat column name for a payload path."""
        keys = [key for key in steps if key is not None]
        # Skip the path's leading array keys, but always keep its last key.
        next_steps = [step for key, step in zip(steps, steps[1:]) if key is not None][
            : len(keys) - 1
        ]
        start = next(
            (n for n, step in enumerate(next_steps) if step is not None),
            len(next_steps),
        )
        names = list(map(self._field_name, ["", *keys], keys))[start:]
        return "_".join(name for name in names if name != SCALARS).replace(".", "_")

    def document(self, required_columns: Set[str], scalar_field: str) -> TypedExpr:
        """Return SQL that parses ``payload`` as a struct with its original keys, and a cast type.

        The cast type uses the output column names. Only ``required_columns`` are read; Spark's
        parser skips the rest. If a key holds objects in some records and scalars in others, the
        scalars are stored in the ``scalar_field`` of the key's struct.
        """

        def resolve_field_name(parent_field: str, field: str) -> str:
            name = self._field_name(parent_field, field)
            return scalar_field if name == SCALARS else name

        columns = {
            name: layout
            for name, (_, layout) in self.columns.items()
            if name in required_columns
        }
        members = dict(
            self._with_columns(self.layout, "", columns, self._trees).items()
        )
        if self.has_deep_records or self._trees.members:
            row_layout = Layout(
                members={
                    COLUMN_MARKER + name: layout for name, layout in columns.items()
                }
            )
            members[ROWS] = Layout(element=row_layout)
        payload_expr = read_payload(Layout(members=members))
        return payload_expr._replace(
            data_type=rename_fields(payload_expr.data_type, "", resolve_field_name)
        )

    def is_irregular(self) -> str | None:
        """Return a SQL predicate for whether ``payload`` is irregular, or None if no record is."""
        conditions = [is_too_deep()] if self.has_deep_records else []
        if self._trees.members:
            arrays_expr = read_payload(self._trees)
            positional_sql = f"CAST({arrays_expr.sql} AS {to_ddl(rename_fields_by_position(arrays_expr.data_type))})"
            is_tree_sql = any_match_sql(
                "arrays", _iter_leaf_routes(self._trees), "{} IS NOT NULL".format
            )
            conditions.append(bind("arrays", positional_sql, is_tree_sql))
        return any_of(conditions) if conditions else None

    def listed_rows(self, required_columns: Set[str], where: str = "true") -> Column:
        """Rewrite ``payload`` as a list of rows; NULL if malformed or ``where`` is not true."""
        prefix = self.prefix
        header = self.header
        root_only_names = {*self.header, *self.root_keys}
        deep_columns = {
            name
            for name in required_columns
            if any(
                DEEP_MARKER in (layout.members or ())
                for layout in self.columns[name][1].beneath()
            )
        }

        def rewrite_document(document: Document) -> str:
            tree = {key: value for key, value in document.items() if key not in header}
            return to_row_list(
                tree, prefix, required_columns, root_only_names, deep_columns
            )

        return map_documents(rewrite_document, "string", where=where)

    def _field_name(self, parent_field: str, field: str) -> str:
        if field in (SEAL, CORRUPT, SCALARS, ROWS):
            return field
        if field.startswith(COLUMN_MARKER):
            return field.removeprefix(COLUMN_MARKER)
        if field.startswith(DEEP_MARKER):
            keys = field.removeprefix(DEEP_MARKER).split(SENTINEL)
            return "_".join(map(self.name, keys, keys[1:])) if keys[1:] else SCALARS
        if parent_field.startswith(COLUMN_MARKER):
            parent_field, _ = self.columns[parent_field.removeprefix(COLUMN_MARKER)]
        return self.name(
            parent_field.removeprefix(SENTINEL), field.removeprefix(SENTINEL)
        )

    @cached_property
    def _trees(self) -> Layout:
        """The arrays that make a record a tree, marked by empty elements, and their ancestors."""

        def find_tree_arrays(
            layout: Layout, inherited_names: set[str], depth: int
        ) -> Layout:
            members = {}
            for key, member in layout.items():
                if member.element is None or key == FOLDED:
                    continue
                element_names = set(self._cells(key, member.element).values())
                if (
                    depth == _MAX_EXPLODE_DEPTH
                    or self.prefix
                    and element_names & inherited_names
                ):
                    members[key] = Layout(element=Layout(members={}))
                elif (
                    subtree := find_tree_arrays(
                        member.element, inherited_names | element_names, depth + 1
                    )
                ).members:
                    members[key] = Layout(element=subtree)
            return Layout(members=members)

        if not self.lists_trees:
            return Layout(members={})
        return find_tree_arrays(
            self.layout, set(self._cells("", self.layout).values()), 0
        )

    def _with_columns(
        self,
        layout: Layout,
        parent_key: str,
        columns: dict[str, Layout],
        trees: Layout | None,
    ) -> Layout:
        """Prune the regular layout to ``columns``, giving each the same type on every branch."""
        if layout.members is None:
            return layout
        members = {}
        names_by_key = self._cells(parent_key, layout)
        for key, member in layout.items():
            subtree = trees and trees.members.get(key, Layout()).element
            column_layout = columns.get(names_by_key.get(key))
            element = None
            if member.element and key != FOLDED and subtree != Layout(members={}):
                element = self._with_columns(member.element, key, columns, subtree)
            if column_layout or element:
                members[key] = replace(column_layout or Layout(), element=element)
        return Layout(members=members)

    def _cells(self, parent_key: str, layout: Layout) -> dict[str, str]:
        """Map each key of an object that can hold a non-array value to its column name."""
        reserved_names = (
            () if layout is self.layout else (*self.header, *self.root_keys)
        )
        names = {
            k: self.name(parent_key, k)
            for k, member in layout.items()
            if not member.only_arrays
        }
        return {key: name for key, name in names.items() if name not in reserved_names}


def _iter_leaf_routes(trees: Layout) -> Iterator[Route]:
    for position, (_, array) in enumerate(trees.items()):
        if array.element.members:
            yield from (
                (position, None, *rest) for rest in _iter_leaf_routes(array.element)
            )
        else:
            yield (position,)
