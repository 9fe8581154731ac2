"""The jobs: cleaning, star schema, measures, reports, audits, landing log and refresh."""
