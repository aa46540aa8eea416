"""hearth: Spark jobs for property-listing feeds, the listing table they feed, and a small CRM.

The library is a set of ``DataFrame -> DataFrame`` operators (``hearth.operators``),
column expressions (``hearth.functions``), table access and versioned publishing
(``hearth.sources``), whole jobs over a table folder (``hearth.plans``) and
continuous jobs (``hearth.streaming``).
"""
