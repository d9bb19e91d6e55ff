"""Jobs over a folder of tables: each reads the raw tables it needs, composes
the operators and returns (and where stated, writes) its result."""
