"""Fleet and lending-portfolio analytics on Spark.

The package turns eight Parquet inputs about a fishing fleet, its owners and
their lenders (vessel registry snapshots, landing notes, AIS activity, last AIS
positions, radio station records, lien documents, annual accounts and a
change-event ledger) into vessel-year catch roll-ups, lender segments, peer
benchmarks and three published tables: a fleet panel, a per-vessel portfolio
view and a capacity summary, each run recorded in a manifest.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in functions, so Catalyst prunes columns, pushes filters into the scans
and picks join strategies; I/O stays in :mod:`fleetgold.sources`.
"""

from fleetgold.config import FleetParams

__all__ = ["FleetParams"]
