"""Delta joins: use the changed rows of a join's inputs to find the part of its result that may be affected.

The inputs form a tree in which children reference parents. Changes are propagated from the parents to the
root with semi-joins, and large parents are then pruned to the keys that the affected rows reference. With
few changes every such join is a broadcast join, so the large tables are scanned but never shuffled.
"""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.joins import filter_by_keys, prune_for_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize

Tables = Mapping[Hashable, DataFrame]

# Once this fraction of the root has changed, as in a backfill, propagating changes shuffles more than a full rebuild.
SWEEPING_SHARE = 1 / 3


@dataclass(frozen=True)
class Reference:
    """A foreign key from `child` to `parent`. `on` maps the child's join key SQL expressions to the parent's.

    If set, `together_by` names a parent column: children whose parents share its value are built together.
    """

    child: Hashable
    parent: Hashable
    on: Mapping[str, str]
    together_by: str | None = None

    def children(self, tables: Tables, parents: DataFrame) -> DataFrame:
        return filter_by_keys(
            tables[self.child], list(self.on), parents.selectExpr(*self.on.values())
        )

    def companions(self, tables: Tables, children: DataFrame) -> DataFrame:
        """Return all child rows in the same `together_by` group as any of the given `children`."""
        parents = tables[self.parent]
        referenced_parents = filter_by_keys(
            parents, list(self.on.values()), children.selectExpr(*self.on)
        )
        return self.children(
            tables,
            filter_by_keys(
                parents, [self.together_by], referenced_parents.select(self.together_by)
            ),
        )


@dataclass(frozen=True)
class ChangeScope:
    """Defines which rows a change affects in a result built from a root table and related tables.

    Each root row is built independently, or with the rows that share its values for the SQL expressions `groups`.
    Changes to other tables propagate only along `references`, which are listed from the root outwards.
    """

    groups: Sequence[str] = ()
    references: Sequence[Reference] = ()

    def pays_off(self, changed_fraction: float) -> bool:
        """Return whether `narrow` is worthwhile when this fraction of the root changed. Results are the same either way."""
        return changed_fraction < SWEEPING_SHARE or not (self.groups or self.references)

    def narrow(
        self, tables: Tables, changes: Tables
    ) -> dict[Hashable, DataFrame] | None:
        """Prune `tables` (root first) to the inputs of the rows affected by `changes`, or return None if none apply."""
        root = next(iter(tables))
        affected = self._reached(root, tables, changes)
        if affected is None:
            return None
        if self.groups:
            grouping_references = [
                reference for reference in self._from(root) if reference.together_by
            ]
            group_members = union_by_name(
                [
                    affected,
                    *(
                        reference.companions(tables, affected)
                        for reference in grouping_references
                    ),
                ]
            )
            affected = materialize(
                filter_by_keys(
                    tables[root], self.groups, group_members.selectExpr(*self.groups)
                )
            )
        elif affected is not changes.get(root):
            affected = materialize(affected.distinct())
        pruned = {**tables, root: affected}
        for reference in self.references:
            join_keys = pruned[reference.child].selectExpr(*reference.on)
            pruned[reference.parent] = prune_for_join(
                tables[reference.parent], list(reference.on.values()), join_keys
            )
        return pruned

    def _from(self, child: Hashable) -> Iterator[Reference]:
        return (reference for reference in self.references if reference.child == child)

    def _reached(
        self, name: Hashable, tables: Tables, changes: Tables
    ) -> DataFrame | None:
        """Return the rows of a table that changed or transitively reference a changed row. May contain duplicates."""
        affected_dfs = [changes[name]] if name in changes else []
        for reference in self._from(name):
            parents = self._reached(reference.parent, tables, changes)
            if parents is not None:
                affected_dfs.append(reference.children(tables, parents))
        return union_by_name(affected_dfs) if affected_dfs else None
