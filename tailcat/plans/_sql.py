"""DuckDB SQL fragments shared by the reference queries that state each analysis in SQL."""

# Year of a valid yyyy-M-d release date, else null.
YEAR = ("CAST(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
        "THEN year(try_strptime(release_date, '%Y-%m-%d')) END AS INTEGER)")


def pieces(column: str, drop_empty: bool = True, blank_is_empty: bool = True) -> str:
    """List expression: split on ',' and trim, like ``tailcat.functions.list_pieces``."""
    split = f"list_transform(string_split({column}, ','), lambda x: trim(x))"
    if drop_empty:
        split = f"list_filter({split}, lambda x: x <> '')"
    empty = f"{column} IS NULL" + (f" OR {column} IN ('', '[]')" if blank_is_empty else "")
    return f"(CASE WHEN {empty} THEN []::VARCHAR[] ELSE {split} END)"
