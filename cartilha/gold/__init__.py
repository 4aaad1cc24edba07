"""Gold layer: published indicators. No table contains student or school identifiers."""
