"""Row-level security, column grants and dynamic masking, applied when a table is read."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import collect_matching_values
from signalyard.functions.masks import Mask


@dataclass(frozen=True)
class AccessPolicy:
    """Row- and column-level access rules for a table.

    Administrators see all data unmasked. Other viewers see only rows whose ``tenant_column`` equals their
    name, with ``masks`` applied. A column listed in ``grants`` is visible only to the viewers listed for it.
    ``denials`` hides a column from the listed viewers and takes precedence over ``grants``.
    """

    tenant_column: str
    administrators: Collection[str] = ()
    masks: Mapping[str, Mask] = field(default_factory=dict)
    grants: Mapping[str, Collection[str]] = field(default_factory=dict)
    denials: Mapping[str, Collection[str]] = field(default_factory=dict)

    def sees_row(self, viewer: str) -> Column:
        return (
            F.lit(True)
            if viewer in self.administrators
            else F.col(self.tenant_column) == viewer
        )

    def shown(self, viewer: str, column_name: str) -> Column:
        """Return the column unchanged, masked or as null, depending on the permissions of ``viewer``."""
        if viewer in self.administrators:
            return F.col(column_name)
        if viewer not in self.grants.get(
            column_name, [viewer]
        ) or viewer in self.denials.get(column_name, ()):
            return F.when(F.lit(False), F.col(column_name))
        return (
            self.masks[column_name](F.col(column_name))
            if column_name in self.masks
            else F.col(column_name)
        )


def apply_access_policy(
    df: DataFrame, policy: AccessPolicy, viewers: Sequence[str]
) -> DataFrame:
    """Return the data visible to each viewer, tagged with a ``viewer`` column, in a single pass over ``df``."""
    unknown_columns = {*policy.masks, *policy.grants, *policy.denials} - set(df.columns)
    if unknown_columns:
        raise ValueError(
            f"the policy protects columns that do not exist: {sorted(unknown_columns)}"
        )

    def build_viewer_row(viewer: str) -> Column:
        secured_columns = (
            policy.shown(viewer, name).alias(name) for name in df.columns
        )
        return F.struct(F.lit(viewer).alias("viewer"), *secured_columns)

    return df.select(
        F.inline(
            collect_matching_values(
                (policy.sees_row(viewer), build_viewer_row(viewer))
                for viewer in viewers
            )
        )
    )
