"""Record layouts: the position, name and role of each field to read from a delimited line.

Parsing, encoding, training and detection are all driven by a layout, which is saved with each
trained model. ``CONNECTION_LAYOUT`` is the default.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from flowguard.schema import FIELDS, LABEL, NORMAL, get_feature_role

ROLES = ("categorical", "binary", "numerical", "label")

_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
# Columns that the jobs add to a record; field names must not collide with them.
_RESERVED_NAMES = frozenset("""
    line line_id file_name message_id sensor_id captured_at received_at data_set route batch
    reason field_count bad_field actual features scores score predicted message
    """.split())


class Field(NamedTuple):
    """A field at a 1-based ``position``. Binary and numerical roles are numeric, others strings."""

    position: int
    name: str
    role: str


@dataclass(frozen=True)
class Layout:
    """The ``fields`` to parse, exactly one of which is the label. Unlisted fields are ignored.

    Any label that does not exactly match ``normal`` is an attack. Lines are split at every
    ``separator``.
    """

    fields: Sequence[Field]
    normal: str = NORMAL
    separator: str = ","

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "fields", tuple(sorted(Field(*field) for field in self.fields))
        )
        for position, name, role in self.fields:
            if not isinstance(position, int) or position < 1:
                raise ValueError(
                    f"the position of {name!r} must be a whole number from 1"
                )
            if role not in ROLES:
                raise ValueError(
                    f"unknown role {role!r}; choose from {', '.join(ROLES)}"
                )
            if (
                not _FIELD_NAME_PATTERN.fullmatch(name)
                or name.lower() in _RESERVED_NAMES
            ):
                raise ValueError(f"{name!r} is reserved, or not a plain name")
        if len({name.lower() for name in self.names}) < len(self.fields):
            raise ValueError("field names must differ by more than their case")
        if len(self._named("label")) != 1 or not self.features or not self.separator:
            raise ValueError(
                "a layout needs exactly one label, a feature and a separator"
            )
        if self.position_of(self.label) in map(self.position_of, self.features):
            raise ValueError("the label's field cannot also be a feature")

    @classmethod
    def from_dict(cls, data: Mapping) -> "Layout":
        """Deserialize a layout from the ``to_dict`` format, as stored in JSON files."""
        return cls(**{**data, "fields": [Field(**field) for field in data["fields"]]})

    def to_dict(self) -> dict:
        return {**vars(self), "fields": [field._asdict() for field in self.fields]}

    def _named(self, *roles: str) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields if field.role in roles)

    @property
    def names(self) -> tuple[str, ...]:
        return self._named(*ROLES)

    @property
    def features(self) -> tuple[str, ...]:
        return self._named("categorical", "binary", "numerical")

    @property
    def categorical(self) -> tuple[str, ...]:
        return self._named("categorical")

    @property
    def numbers(self) -> tuple[str, ...]:
        return self._named("binary", "numerical")

    @property
    def numbers_by_role(self) -> tuple[str, ...]:
        """Numeric field names in feature vector order: binary first, then numerical."""
        return self._named("binary") + self._named("numerical")

    @property
    def label(self) -> str:
        return self._named("label")[0]

    def position_of(self, name: str) -> int:
        return next(field.position for field in self.fields if field.name == name)

    def width(self, labelled: bool) -> int:
        """Return the minimum number of fields in a valid line."""
        return max(map(self.position_of, self.names if labelled else self.features))


CONNECTION_LAYOUT = Layout(
    [
        Field(position, name, "label" if name == LABEL else get_feature_role(name))
        for position, name in enumerate(FIELDS, 1)
    ]
)
