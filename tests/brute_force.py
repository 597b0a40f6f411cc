"""Brute-force reference implementations of the library's algorithms, in plain Python and NumPy."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np

from tests.support import connect_duckdb

WHITE_SPACE = " \t\n\r\x0b\x0c"


def fetch(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def load_vectors(data_dir, table):
    return {
        key: np.array(features) for key, features in fetch(data_dir, f"FROM {table}")
    }


def csv_records(text):
    """Parse CSV text one character at a time, skipping empty lines."""
    records, fields, value = [], [], []
    field_started = in_quotes = False
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        if in_quotes and pair == '""':
            value.append('"')
            position += 1
        elif in_quotes:
            in_quotes = char != '"'
            value.append(char if in_quotes else "")
        elif char == "\n" or pair == "\r\n":
            position += pair == "\r\n"
            if fields or field_started:
                records.append([*fields, "".join(value)])
            fields, value, field_started = [], [], False
        elif char == ",":
            fields.append("".join(value))
            value, field_started = [], False
        else:
            in_quotes = char == '"' and not field_started
            value.append("" if in_quotes else char)
            field_started = True
        position += 1
    return [*records, [*fields, "".join(value)]] if fields or field_started else records


def five_fields(record):
    return tuple(value or None for value in [*record, *[None] * 5][:5])


def export_id(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", (text or "").strip(WHITE_SPACE))
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def is_decimal(text):
    return (
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        is not None
    )


def rating(text):
    text = (text or "").strip(WHITE_SPACE)
    with np.errstate(over="ignore"):
        value = float(np.float32(text)) if is_decimal(text) else math.nan
    return value if math.isfinite(value) else None


def cleaned(records):
    parsed_rows = [
        (export_id(fields[0]), export_id(fields[1]), rating(fields[3]))
        for fields in map(five_fields, records)
    ]
    return [row for row in parsed_rows if None not in row and row[2] != 0]


def fit_nonnegative_vectors(ratings, fixed_factors, reg_param=0.15):
    """Return the rating count and non-negative least squares vector for each key of ``(key, other_id, rating)``.

    Enumerates every active set (the coefficients fixed at zero) and selects the feasible solution with the lowest loss.
    """
    rows_by_key = defaultdict(list)
    for key, other_id, rating_value in ratings:
        if other_id in fixed_factors:
            rows_by_key[key].append([*fixed_factors[other_id], rating_value])
    matrices = [np.array(rows) for rows in rows_by_key.values()]
    rank = matrices[0].shape[1] - 1
    gram_matrices = np.array(
        [m[:, :-1].T @ m[:, :-1] + reg_param * len(m) * np.eye(rank) for m in matrices]
    )
    rhs = np.array([m[:, :-1].T @ m[:, -1] for m in matrices])
    best_vectors = np.zeros_like(rhs)
    best_loss = np.zeros(len(rhs))
    for num_free in range(1, rank + 1):
        for free in map(list, itertools.combinations(range(rank), num_free)):
            candidates = np.zeros_like(rhs)
            candidates[:, free] = np.linalg.solve(
                gram_matrices[:, free][:, :, free], rhs[:, free, None]
            )[..., 0]
            loss = -(candidates * rhs).sum(axis=1)
            improved = (candidates >= 0).all(axis=1) & (loss < best_loss)
            best_vectors[improved], best_loss[improved] = (
                candidates[improved],
                loss[improved],
            )
    return {
        key: (len(matrix), vector)
        for key, matrix, vector in zip(rows_by_key, matrices, best_vectors)
    }


def k_core(ratings, min_degree=5):
    while True:
        user_counts, recipe_counts = Counter(row[0] for row in ratings), Counter(
            row[1] for row in ratings
        )
        filtered = [
            row
            for row in ratings
            if user_counts[row[0]] >= min_degree and recipe_counts[row[1]] >= min_degree
        ]
        if len(filtered) == len(ratings):
            return filtered
        ratings = filtered


def components(ratings):
    neighbours = defaultdict(set)
    for user, recipe, _ in ratings:
        neighbours["user", user].add(("recipe", recipe))
        neighbours["recipe", recipe].add(("user", user))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        recipes = [key for node_type, key in component if node_type == "recipe"]
        summary = min(recipes), len(component) - len(recipes), len(recipes)
        rows += [(*node, *summary) for node in component]
    return rows
