"""Check exact jobs that are hard to express in SQL against plain Python on the same rows."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from studyclock import analytics, audits, models
from studyclock.definitions import expand_references
from studyclock.operators import skew, timeline
from studyclock.vocabulary import CLOSING_STATUSES
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(params=["messy", "sample", "empty"])
def folder(request, monkeypatch):
    if request.param == "messy":
        monkeypatch.setattr(skew, "CROWDED_ROWS", 5)
        monkeypatch.setattr(timeline, "SLICE_ROWS", 40)
    return request.getfixturevalue(request.param)


def run_reference_query(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as conn:
        return conn.sql(expand_references(query)).fetchall()


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_exam_names_match_nearest_catalogue_entry(spark, folder):
    catalogue = []
    for id, name in run_reference_query(
        folder, "SELECT id, name FROM mod_studies WHERE name IS NOT NULL"
    ):
        if words := re.findall(rb"[a-z0-9\x80-\xff]+", name.encode().lower()):
            catalogue.append((b" ".join(words).decode(), id, name))

    expected = []
    for exam, order_count in run_reference_query(
        folder, "SELECT exam, count(*) FROM $normalised_exams GROUP BY exam"
    ):
        distance, id, name = min(
            (edit_distance(exam, text), *entry) for text, *entry in catalogue
        )
        expected.append(
            (
                exam,
                order_count,
                *((id, name, distance) if distance <= 8 else 3 * [None]),
            )
        )
    assert_same_rows(audits.exam_catalogue_match(spark, folder).collect(), expected)


def test_patient_record_groups_match_connected_components(spark, folder):
    query = """
        SELECT id, patient, if(trim(studies.order_id, ' ') <> '', studies.order_id, NULL)
        FROM studies LEFT JOIN $patient_studies USING (id)"""
    studies, components = run_reference_query(folder, query), {}
    for row in studies:
        nodes = {node for node in enumerate(row) if node[1] is not None}
        component = nodes.union(*[components.get(node, ()) for node in nodes])
        components |= dict.fromkeys(component, component)

    expected = []
    for id, _, _ in studies:
        ids, patients = (
            [v for kind, v in components[0, id] if kind == target_kind]
            for target_kind in (0, 1)
        )
        expected.append((id, min(ids), len(ids), len(patients)))
    assert_same_rows(analytics.patient_record_groups(spark, folder).collect(), expected)


def test_outcome_odds_match_markov_chain_absorption_probabilities(spark, folder):
    histories = defaultdict(list)
    transitions = Counter()
    query = "SELECT study_fk, status FROM $status_events ORDER BY created_at, id"
    for study_id, status in run_reference_query(folder, query):
        histories[study_id].append(status)
    for history in histories.values():
        for status, next_status in pairwise([*history, None]):
            if status in CLOSING_STATUSES:
                break
            transitions[status, next_status] += 1

    states = sorted({status for status, _ in transitions})
    targets = [*states, "COMPLETED", "MERGED", "DELETED", None]
    counts = np.array([transitions[a, b] for a in states for b in targets]).reshape(
        -1, len(targets)
    )
    transient, absorbing = np.hsplit(
        counts / counts.sum(axis=1, keepdims=True), [len(states)]
    )
    visits = np.linalg.inv(np.eye(len(states)) - transient)
    expected = [
        (
            state,
            int(counts[i].sum()),
            completed,
            merged + deleted,
            stalled,
            visits[i].sum(),
        )
        for i, state in enumerate(states)
        for completed, merged, deleted, stalled in [visits[i] @ absorbing]
    ]
    assert_same_rows(models.status_outcome_odds(spark, folder).collect(), expected)


def test_effects_match_ten_backfitting_iterations_on_unaggregated_studies(
    spark, folder
):
    query = """
        SELECT client_id, reader_id, modalities, tat_min
        FROM $timed_studies JOIN $last_readers USING (study_id)
        WHERE client_id IS NOT NULL AND tat_min >= 0"""
    studies = run_reference_query(folder, query)
    by_modality = defaultdict(list)
    for _, _, modality, minutes in studies:
        by_modality[modality].append(math.log1p(minutes))
    means = {modality: fmean(values) for modality, values in by_modality.items()}

    effects = [{}, {}]
    sizes = [Counter(row[factor] for row in studies) for factor in (0, 1)]
    for factor in 10 * [0, 1]:
        residual_sums = Counter()
        for row in studies:
            other_effect = effects[1 - factor].get(row[1 - factor], 0)
            residual_sums[row[factor]] += (
                math.log1p(row[3]) - means[row[2]] - other_effect
            )
        effects[factor] = {
            id: total / (sizes[factor][id] + 10) for id, total in residual_sums.items()
        }

    expected = [
        (kind, id, sizes[factor][id], math.exp(effect))
        for factor, kind in enumerate(["site", "reader"])
        for id, effect in effects[factor].items()
    ]
    assert_same_rows(models.site_reader_tat_effects(spark, folder).collect(), expected)
