"""The layout of a log's payloads: a schema in which one path may hold several kinds of value."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rowmill.functions.documents import MAX_TYPED_DEPTH
from rowmill.plans.types import BIG_INTEGER, to_struct_type, widen

# A path into a payload: a key for each object level, None for each array level.
PathSteps = tuple[str | None, ...]

_SCALAR_TYPES = {"STRING": StringType(), "BOOLEAN": BooleanType(), "BIGINT": LongType()}
# The parser types integers as decimals only when they exceed 64 bits, which takes 19 digits.
_SCALAR_TYPES |= {f"DECIMAL({digits},0)": BIG_INTEGER for digits in range(19, 39)}


def prefixed(parent_key: str, key: str) -> str:
    """Prefix a key with its parent key. The root and empty parent keys add no prefix."""
    return f"{parent_key}_{key}" if parent_key else key


def format_path(path: PathSteps) -> str:
    """Format a path as slash-separated keys, with ``[]`` for array elements."""
    return "".join("[]" if step is None else f"/{step}" for step in path)[1:]


@dataclass(frozen=True)
class Layout:
    """A schema node that describes the values at one payload path.

    A Spark schema falls back to string for a key that is an array in one record and an object in
    the next. A layout tracks scalars, objects and arrays separately, so that each record is
    expanded according to its own shape. A node with none of the three holds only nulls.

    Attributes:
        scalar: the type of its strings, numbers and booleans, if it has any.
        members: the layout under each key, if it has objects.
        element: the layout of the elements, if it has arrays.
        declared: whether values may not match ``scalar`` and must be validated, because the type
            was declared by the caller or widened to string from conflicting types.
    """

    scalar: DataType | None = None
    members: Mapping[str, Layout] | None = None
    element: Layout | None = None
    declared: bool = False

    @classmethod
    def of(cls, schema: DataType | str) -> Layout:
        """Build a declared layout from a Spark type or a DDL schema string."""
        data_type = to_struct_type(schema)
        if isinstance(data_type, StructType):
            return cls(
                members={field.name: cls.of(field.dataType) for field in data_type}
            )
        if isinstance(data_type, ArrayType):
            return cls(element=cls.of(data_type.elementType))
        return cls(scalar=data_type, declared=True)

    @classmethod
    def observed(cls, type_names: Mapping[PathSteps, set[str]]) -> Layout:
        """Build a layout from the type names observed at each path."""
        children_by_path: dict[PathSteps, dict] = defaultdict(dict)
        for path in sorted(filter(None, type_names), key=len, reverse=True):
            observed_types = type_names[path]
            children = children_by_path.pop(path, {})
            element = children.pop(None, cls())
            scalar_names = observed_types - {"OBJECT", "ARRAY", "VOID"}
            scalar_types = [
                _SCALAR_TYPES.get(name, DoubleType()) for name in scalar_names
            ]
            children_by_path[path[:-1]][path[-1]] = replace(
                reduce(cls.merged, map(cls, scalar_types), cls()),
                members=(
                    dict(sorted(children.items()))
                    if "OBJECT" in observed_types
                    else None
                ),
                element=element if "ARRAY" in observed_types else None,
            )
        return cls(members=dict(sorted(children_by_path[()].items())))

    @property
    def only_arrays(self) -> bool:
        return self.element is not None and self.scalar is None and self.members is None

    @property
    def is_mixed(self) -> bool:
        return (
            sum(kind is not None for kind in (self.scalar, self.members, self.element))
            > 1
        )

    @cached_property
    def is_uniform(self) -> bool:
        """Whether this node and its descendants are each known to hold a single kind of value."""
        children = [member for _, member in self.items()] + [self.element] * bool(
            self.element
        )
        return not (self.declared or self.is_mixed) and all(
            child.is_uniform for child in children
        )

    @property
    def has_bad_elements(self) -> bool:
        """Whether any branching array has an element that is a scalar or an array."""
        return any(node.scalar or node.element for _, _, node in self.branch_objects())

    def has_arrays(self) -> bool:
        return any(node.element is not None for node in self.beneath())

    def beneath(self) -> list[Layout]:
        """Return this node and all of its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += [member for _, member in node.items()] + [node.element] * bool(
                node.element
            )
        return nodes

    def items(self) -> Iterable[tuple[str, Layout]]:
        return (self.members or {}).items()

    def without_arrays(self) -> Layout:
        return replace(self, element=None)

    def without(self, keys: Iterable[str]) -> Layout:
        """Return the layout without the given root keys."""
        dropped_keys = set(keys)
        return Layout(
            members={
                key: member for key, member in self.items() if key not in dropped_keys
            }
        )

    def rebuilt(self, transform: Callable[[Layout], Layout]) -> Layout:
        """Return the layout with ``transform`` applied to each node, top-down."""
        node = transform(self)
        members = node.members and {
            key: member.rebuilt(transform) for key, member in node.items()
        }
        return replace(
            node,
            members=members,
            element=node.element and node.element.rebuilt(transform),
        )

    def merged(self, other: Layout) -> Layout:
        """Merge two layouts into one that can hold the values of both."""

        def merge_optional(first, second, combine):
            present = [value for value in (first, second) if value is not None]
            return reduce(combine, present) if present else None

        def merge_members(first, second):
            keys = {**first, **second}
            return {
                key: merge_optional(first.get(key), second.get(key), Layout.merged)
                for key in keys
            }

        scalar = merge_optional(self.scalar, other.scalar, widen)
        widened_to_string = scalar == StringType() and {self.scalar, other.scalar} - {
            scalar,
            None,
        }
        return Layout(
            scalar=scalar,
            members=merge_optional(self.members, other.members, merge_members),
            element=merge_optional(self.element, other.element, Layout.merged),
            declared=self.declared or other.declared or bool(widened_to_string),
        )

    def with_hints(
        self, hints: Layout, add_missing: bool, branching: bool = True
    ) -> Layout:
        """Return this inferred layout with its types overridden by schema hints.

        Paths without a hint keep their inferred types, and a branching array still branches
        regardless of its hint. With ``add_missing``, hinted paths that were never observed are
        added. Hinted keys come first, so they keep their names when colliding names are numbered.
        """
        if hints.element is not None:
            element = (self.element or Layout()).with_hints(
                hints.element, add_missing, branching
            )
            return Layout(element=element)
        if hints.members is None:
            return self if self == Layout(scalar=hints.scalar) else hints
        hinted, unhinted = {}, dict(self.items())
        for key, hint in hints.items():
            if key in unhinted or add_missing:
                inferred = unhinted.pop(key, Layout())
                hinted[key] = inferred.with_hints(
                    hint, add_missing, branching and hint.only_arrays
                )
                if branching and hint.element is None:
                    hinted[key] = replace(hinted[key], element=inferred.element)
        return Layout(members=hinted | unhinted)

    def branch_objects(self) -> Iterator[tuple[int, str, Layout]]:
        """Yield (depth, array key, layout) for the root and each branching array's elements."""
        depth, level = 0, [("", self)]
        while level:
            yield from ((depth, key, layout) for key, layout in level)
            members = [item for _, layout in level for item in layout.items()]
            depth, level = depth + 1, [
                (key, member.element) for key, member in members if member.element
            ]

    def to_schema(self) -> StructType:
        """Convert to the Spark schema that JSON schema inference would produce.

        Mixed-kind and null-only paths become strings. So do values nested too deeply for a Spark
        type, which are then read as JSON text. Empty keys, objects without fields and arrays of
        such objects are omitted.
        """
        return self._to_type(MAX_TYPED_DEPTH) or StructType()

    def described_paths(self) -> list[tuple[str, str]]:
        """Return (path, type name) pairs by the rules of ``to_schema``, with no depth limit."""
        nodes = [(key, member, None) for key, member in self.items() if key]
        for index, (path, layout, _) in enumerate(nodes):
            if not layout.is_mixed:
                nodes += [
                    (f"{path}/{key}", member, index)
                    for key, member in layout.items()
                    if key
                ]
                nodes += [(f"{path}[]", layout.element, index)] * layout.only_arrays
        path_types, non_empty_parents = [], set()
        for index, (path, layout, parent_index) in reversed(list(enumerate(nodes))):
            if leaf_type := layout._leaf_type():
                path_types.append((path, leaf_type.simpleString().partition("(")[0]))
            elif index in non_empty_parents:
                path_types.append((path, "array" if layout.only_arrays else "struct"))
            else:
                continue
            non_empty_parents.add(parent_index)
        return path_types[::-1]

    def _leaf_type(self) -> DataType | None:
        if self.is_mixed or self == Layout():
            return StringType()
        return self.scalar

    def _to_type(self, max_depth: int) -> DataType | None:
        if (leaf_type := self._leaf_type()) or not max_depth:
            return leaf_type or StringType()
        if self.element is not None:
            element_type = self.element._to_type(max_depth - 1)
            return None if element_type is None else ArrayType(element_type)
        types = {
            key: member._to_type(max_depth - 1) for key, member in self.items() if key
        }
        fields = [
            StructField(key, data_type)
            for key, data_type in types.items()
            if data_type is not None
        ]
        return StructType(fields) or None
