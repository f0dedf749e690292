"""Business logic as DataFrame transformations. Nothing in this package reads or publishes tables.

Reports expect cleaned customers and subscriptions. The three large fact tables (invoices, usage and tickets) may still
contain orphan rows, as they do in a `Dataset`. Each report checks the foreign key itself, after aggregating where
possible, so that it joins one row per account instead of every fact row. Fully cleaned tables give the same result.

Operators are lazy, with two exceptions: ranking with `OrderedGroups` checkpoints its input, and a row-level join
to a parent table that is too large to broadcast first checks for hot keys.
"""
