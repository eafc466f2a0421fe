"""Normalize chat records in different JSON layouts to a canonical list of turns.

A record's fingerprint is a hash of its nested field paths. It selects one of the declared layouts,
which defines the role and text fields. One table may mix any number of layouts. Normalization uses
only built-in row-level expressions, so it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import bind


def _extract_text(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class SingleTurn:
    """A turn with a fixed role, whose text is its non-empty fields joined by blank lines.

    A turn without ``required`` fields is omitted when its text is empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        parts = [
            F.nullif(_extract_text(record, path), F.lit(""))
            for path in self.required + self.optional
        ]
        turns = F.array(_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return turns if self.required else F.filter(turns, lambda turn: turn.text != "")


@dataclass(frozen=True)
class TurnList:
    """An array of messages, each with a role field and a text field. ``roles`` maps source roles to canonical ones."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"

    def turns(self, record: Column) -> Column:
        role_map = F.create_map(*map(F.lit, chain(*self.roles.items()))).cast(
            "map<string,string>"
        )

        def normalize_message(message: Column) -> Column:
            role = _extract_text(message, self.role_field)
            return _turn_struct(
                F.coalesce(F.try_element_at(role_map, role), role),
                _extract_text(message, self.text_field),
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"),
            normalize_message,
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema, defined by the ordered parts that produce its turns."""

    name: str
    parts: tuple[SingleTurn | TurnList, ...]

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Yield the required paths combined with each subset of the optional paths."""
        required = frozenset(path for part in self.parts for path in part.required)
        optional = [path for part in self.parts for path in part.optional]
        for size in range(len(optional) + 1):
            yield from (
                required.union(subset) for subset in combinations(optional, size)
            )


_SYSTEM = SingleTurn("system", optional=("system",))
LAYOUTS = (
    # Some datasets duplicate the first message in `prompt`; the field is allowed but ignored.
    Layout(
        "messages",
        (_SYSTEM, TurnList("messages", "role", "content", optional=("prompt",))),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            SingleTurn("user", ("instruction",), ("input",)),
            SingleTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM,
            SingleTurn("user", ("prompt",)),
            SingleTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            SingleTurn("user", ("question.text",)),
            SingleTurn("assistant", ("answer.text",)),
        ),
    ),
)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted leaf paths, such as ``messages[].role``, traversing up to ``max_depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        entries = F.map_entries(parent.value.try_cast("map<string,variant>"))
        elements = parent.value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                entries,
                lambda entry: make_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(
                    F.concat_ws("", parent.path, F.lit("[]")), element
                ),
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit(None).cast("string"), record))
    leaves = F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        root,
        lambda nodes, _: F.flatten(F.transform(nodes, expand_node)),
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves.path)))


def _fingerprint(sorted_paths: Column) -> Column:
    return F.xxhash64(F.array_join(sorted_paths, "\n"))


def _index_layouts_by_paths(layouts: Sequence[Layout]) -> dict[frozenset[str], str]:
    layout_index: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if layout_index.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_index[paths]} and {layout.name} both claim the fields {sorted(paths)}"
                )
    return layout_index


def with_turns(
    records_df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``fingerprint``, ``layout`` and ``turns`` (role and text structs).

    Undeclared fields, such as IDs and ratings, are excluded from the fingerprint. Layouts must match
    exactly: a record that is null, is invalid JSON, lacks a required field or mixes fields from two
    layouts is kept with null ``layout`` and ``turns``. A null role or text is treated as empty.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the three
    output names are replaced.
    """
    layout_index = _index_layouts_by_paths(layouts)
    declared_paths = sorted(frozenset().union(*layout_index))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in declared_paths)
    fingerprints = F.array(
        *[_fingerprint(F.lit(sorted(paths))) for paths in layout_index]
    )
    registry = F.map_from_arrays(fingerprints, F.lit([*layout_index.values()]))

    def normalize_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            name = F.try_element_at(registry, fingerprint)
            turns = [
                F.when(
                    name == layout.name,
                    F.concat(*[part.turns(record) for part in layout.parts]),
                )
                for layout in layouts
            ]
            return F.struct(
                fingerprint.alias("fingerprint"),
                name.alias("layout"),
                F.coalesce(*turns).alias("turns"),
            )

        return bind(
            _fingerprint(
                F.array_intersect(field_paths(record, max_depth), F.lit(declared_paths))
            ),
            apply_layout,
        )

    base_df = records_df.drop("fingerprint", "layout", "turns")
    return base_df.select(
        "*", F.inline(F.transform(F.array(F.try_parse_json(column)), normalize_record))
    )


def summarize_unmapped_schemas(
    df: DataFrame, column: str = "record", max_depth: int = 6
) -> DataFrame:
    """Count the ``records`` that ``with_turns`` left unmapped, grouped by their field ``paths``."""
    paths = field_paths(F.try_parse_json(column), max_depth).alias("paths")
    return (
        df.filter(F.col("layout").isNull())
        .select(paths)
        .groupBy("paths")
        .agg(F.count("*").alias("records"))
    )
