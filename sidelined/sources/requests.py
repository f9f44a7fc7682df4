"""Extract features from records, JSON bodies and form bodies, in batch or streaming. Bad bodies never fail a job."""

import secrets

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.columns import CATEGORICAL_FEATURE, FEATURE_COLUMNS, NUMERIC_FEATURES
from sidelined.functions.sql import array_literal, case_when, literal
from sidelined.functions.text import parse_decimal, form_decode
from sidelined.operators.shaping import with_column_evaluated_once
from sidelined.runtime.shipping import ship_package
from sidelined.sources.json_objects import simplify_json_object

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unreadable')"


def with_aligned_inputs(df: DataFrame) -> DataFrame:
    """Add or cast all feature columns using the same rules as for request bodies, preserving other columns.

    Missing numeric columns and non-decimal strings default to 0. Nulls are preserved and leave the row unscored.
    """
    dtypes = dict(df.dtypes)

    def build_numeric_expr(name: str) -> str:
        if name not in dtypes:
            return "0D"
        if dtypes[name] == "string":
            return f"IF({name} IS NULL, NULL, coalesce({parse_decimal(name)}, 0D))"
        return f"double({name})"

    feature_exprs = {name: build_numeric_expr(name) for name in NUMERIC_FEATURES}
    feature_exprs[CATEGORICAL_FEATURE] = (
        f"string({CATEGORICAL_FEATURE if CATEGORICAL_FEATURE in dtypes else 'NULL'})"
    )
    return df.withColumns({name: F.expr(expr) for name, expr in feature_exprs.items()})


def with_json_inputs(requests_df: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``status`` and the feature columns, which are all null unless the status is ``ok``.

    A body is ``malformed`` unless it is exactly one JSON object, and ``invalid`` if a numeric feature is null, an array
    or an object. Booleans are cast to 1 or 0 and decimal strings are parsed; other strings and missing keys become 0.
    """
    passthrough_columns = [name for name in requests_df.columns if name != "body"]
    parsed_df = _with_parsed_json(requests_df)
    variants_expr = (
        f"array({', '.join(f'_record.{name}' for name in NUMERIC_FEATURES)})"
    )
    numeric_df = with_column_evaluated_once(
        parsed_df,
        "_numbers",
        f"transform({variants_expr}, member -> {_json_number_expr('member')})",
    )
    error_cases = [
        ("_record IS NULL", "'malformed'"),
        ("exists(_numbers, number -> number IS NULL)", "'invalid'"),
    ]
    feature_exprs = {
        name: f"_numbers[{index}]" for index, name in enumerate(NUMERIC_FEATURES)
    }
    feature_exprs[CATEGORICAL_FEATURE] = _json_string_expr(
        f"_record.{CATEGORICAL_FEATURE}"
    )
    return with_column_evaluated_once(
        numeric_df, "status", case_when(error_cases, otherwise="'ok'")
    ).selectExpr(
        *passthrough_columns,
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in feature_exprs.items()
        ),
    )


def _with_parsed_json(requests_df: DataFrame) -> DataFrame:
    """Add ``_record``, the features as variants that keep their JSON type; null unless the body is exactly one object.

    Spark parses only the first JSON value and ignores trailing content. To detect this, the body is wrapped in an
    array between two random sentinels that it cannot forge, and both must be parsed as its adjacent elements.

    Spark also rejects some valid objects: very long numbers or keys, deep nesting, and duplicate keys inside a
    feature value. Only rejected bodies are passed to a fallback Python UDF, which rewrites valid ones as flat JSON.
    """
    sentinel = secrets.token_hex(8)
    prefix = f'{{"items":[{{"seal":"{sentinel}"}},'
    suffix = f',{{"seal":"{sentinel}"}}]}}'
    features_ddl = ", ".join(f"{name}: variant" for name in FEATURE_COLUMNS)
    schema = f"items array<struct<seal: variant, {features_ddl}>>, unreadable string"
    parse_expr = f"from_json(concat({literal(prefix)}, body, {literal(suffix)}), {literal(schema)}, {_STRICT_JSON_OPTIONS})"

    sentinels_match_expr = " AND ".join(
        f"string(get(_parsed.items, {index}).seal) = {literal(sentinel)}"
        for index in (0, 2)
    )
    is_valid_expr = f"_parsed.unreadable IS NULL AND size(_parsed.items) = 3 AND {sentinels_match_expr}"
    parsed_df = with_column_evaluated_once(
        requests_df, "_parsed", parse_expr
    ).selectExpr(
        *requests_df.columns, f"IF({is_valid_expr}, _parsed.items[1], NULL) AS _read"
    )

    @F.arrow_udf("string")
    def simplify_json_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                body and simplify_json_object(body, FEATURE_COLUMNS)
                for body in bodies.to_pylist()
            ],
            pa.string(),
        )

    ship_package(requests_df.sparkSession)
    unparsed_body = F.expr(
        "IF(_read IS NULL AND contains(body, '}'), make_valid_utf8(body), NULL)"
    )
    with_fallback_df = parsed_df.withColumn("_simple", simplify_json_udf(unparsed_body))
    return with_column_evaluated_once(
        with_fallback_df,
        "_record",
        f"coalesce(_read, from_json(_simple, 'struct<seal: variant, {features_ddl}>'))",
    )


def _json_string_expr(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _json_number_expr(value: str) -> str:
    from_string_expr = f"coalesce({parse_decimal(f'string({value})')}, 0D)"
    # Integers are by far the most common type, and casting their JSON text is faster than casting the variant.
    cast_exprs = {"BIGINT": f"double(to_json({value}))", "STRING": from_string_expr}
    type_cases = [
        (f"schema_of_variant({value}) = {literal(dtype)}", expr)
        for dtype, expr in cast_exprs.items()
    ]
    return case_when(
        [(f"{value} IS NULL", "0D"), *type_cases],
        otherwise=f"try_cast({value} AS DOUBLE)",
    )


def with_form_inputs(posts_df: DataFrame) -> DataFrame:
    """Replace a URL-encoded ``body`` with the feature columns.

    For duplicate keys, the first value is used. Numeric features default to 0 unless the value is a decimal number.
    The position group is passed through as sent, and is null if missing.
    """
    passthrough_columns = [name for name in posts_df.columns if name != "body"]
    key_expr = form_decode("substring_index(pair, '=', 1)")
    value_expr = form_decode("substr(pair, length(substring_index(pair, '=', 1)) + 2)")
    first_pairs_expr = f"transform({array_literal(FEATURE_COLUMNS)}, name -> get(_pairs, int(array_position(_names, name)) - 1))"

    pairs_df = posts_df.selectExpr(
        *passthrough_columns, "split(coalesce(body, ''), '&') AS _pairs"
    )
    keys_df = with_column_evaluated_once(
        pairs_df, "_names", f"transform(_pairs, pair -> {key_expr})"
    )
    values_df = with_column_evaluated_once(
        keys_df, "_texts", f"transform({first_pairs_expr}, pair -> {value_expr})"
    )
    numeric_df = with_column_evaluated_once(
        values_df,
        "_numbers",
        f"transform(_texts, text -> coalesce({parse_decimal('text')}, 0D))",
    )
    feature_exprs = (
        f"{'_texts' if name == CATEGORICAL_FEATURE else '_numbers'}[{index}] AS {name}"
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    return numeric_df.selectExpr(*passthrough_columns, *feature_exprs)
