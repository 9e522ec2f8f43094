"""refmark: referral-reward validation and column profiling on Spark.

The package cleans the raw tables of a gym-membership referral programme,
reduces its history tables to their current rows, joins six lookups onto every
referral, renders times on each row's local clock and marks every referral
reward valid or invalid under the programme's fraud rules. It also profiles
every column of every input table.

Layout:

- ``functions``: ``Column -> Column`` helpers (cleaning, text, time).
- ``operators``: generic ``DataFrame -> DataFrame`` building blocks (latest row
  per key, lookup joins, gap-free numbering, running aggregates, profiling).
- ``sources``: reading and writing tables.
- ``plans``: the referral and profiling jobs, one function per result.
- ``streaming``: the same rules over appended input with Structured Streaming.
"""

from refmark.session import prepare_session, shared_dir

__all__ = ["prepare_session", "shared_dir"]
