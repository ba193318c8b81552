"""DataFrame operators: filters, reshaping, stacking and series, revisions, audits."""
