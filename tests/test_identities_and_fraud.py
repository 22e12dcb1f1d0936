"""Entity resolution and fraud scoring tests. All people, firms and fraud cases are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from deedmill.models.fraud import unusual_deed_scores
from deedmill.models.identities import preserve_party_ids, resolve_party_identities
from deedmill.operators.frames import build_report
from tests.comparing import measure_shuffle_bytes
from tests.made_up import legal, master, party, make_tax_lot, write_part, write_tables


def make_mention_tables(mentions: dict[str, tuple]) -> dict[str, list[dict]]:
    """Build party and legal tables with one document per (name, mailing address, lot) mention."""
    return {
        "real_parties": [
            party(key, 2, name, address_1=address)
            for key, (name, address, _) in mentions.items()
        ],
        "real_legals": [legal(key, lot) for key, (_, _, lot) in mentions.items()],
    }


def ids(resolved_df) -> dict[str, str]:
    return {row.document_id: row.party_id for row in resolved_df.collect()}


def get_same_party_pairs(labels: dict[str, str]) -> set[tuple[str, str]]:
    clusters = defaultdict(list)
    for document_id, label in sorted(labels.items()):
        clusters[label].append(document_id)
    return {
        pair
        for document_ids in clusters.values()
        for pair in combinations(document_ids, 2)
    }


def test_matches_typos_and_address_changes_but_not_name_collisions(
    spark, tmp_path, folder
):
    mentions = {
        "ana 1": ("MORVELL, ANNIKA B", "1 OAK ST", 1),
        "ana typo": ("MORVELLL, ANNIKA B.", "1 Oak Street", 2),
        "ana accent": ("Mórvell Annika B", "1 OAK ST.", 3),
        "ana decomposed": ("MO\u0301RVELL, ANNIKA B", None, 3),
        "ana moved": ("MORVELL, ANNIKA B", "9 ELM ROAD", 1),
        "ana swapped": ("MROVELL, ANNIKA B", "9 ELM ROAD", 4),
        "sister 1": ("MORVELL, ANNIKA C", "1 OAK ST", 1),
        "sister without address": ("MORVELL, ANNIKA C", None, 9),
        "namesake 1": ("MORVELL, ANNIKA B", "77 FAR AVE", 0),
        "homeless 1": ("MORVELL, ANNIKA B", "", 0),
        "firm 1": ("TARNWICK 12 REALTY, L.L.C.", "5 FIR ST", 6),
        "firm branch": ("Tarnwick 12 Realty LLC", "6 ASH ST", 7),
        "other 1": ("TARNWICK 13 REALTY LLC", "5 FIR ST", 6),
    }
    data_dir = write_tables(
        tmp_path,
        **make_mention_tables(
            mentions | {"blank 1": ("", None, 1), "null 1": (None, "", 1)}
        ),
    )
    before = ids(resolve_party_identities(spark, data_dir, folder.path))
    assert before.keys() == mentions.keys()
    assert get_same_party_pairs(before) == get_same_party_pairs(
        {key: key.split()[0] for key in mentions}
    )

    new_mentions = {
        f"ana new {n}": ("MORVELL, ANNIKA B", f"{n} NEW ROAD", 1) for n in range(20)
    }
    for name, rows in make_mention_tables(new_mentions).items():
        write_part(tmp_path, name, rows)
    after = ids(resolve_party_identities(spark, data_dir, folder.path))
    assert after == before | dict.fromkeys(new_mentions, before["ana 1"])


def test_records_without_match_candidates_are_shuffled_once(unbroadcast, tmp_path):
    rng = random.Random(3)
    mentions = {
        f"D{n}": (rng.randbytes(8).hex(), rng.randbytes(500).hex(), n)
        for n in range(1_000)
    }
    data_dir = write_tables(tmp_path, **make_mention_tables(mentions))
    party_ids = {}
    shuffle_bytes = measure_shuffle_bytes(
        unbroadcast,
        lambda: party_ids.update(ids(resolve_party_identities(unbroadcast, data_dir))),
    )
    assert len(set(party_ids.values())) == len(mentions)
    assert (
        0 < shuffle_bytes < 2 * sum(len(address) for _, address, _ in mentions.values())
    )


def test_matching_handles_multiple_lots_short_tokens_token_order_and_locality(
    spark, tmp_path
):
    eastwick = {"city": "Eastwick", "state": "NY", "zip": "10001"}
    westford = {"city": "WESTFORD", "state": "OR", "zip": "97001"}
    mentions = {
        "buyer of two": ("VANE, ODILE", "1 OAK ST", {}, [1, 2]),
        "buyer sells the higher": ("VANE, ODILE", "2 ELM ST", {}, [2]),
        "park 1": ("PARK, JOHN", "3 ASH ST", {}, [3]),
        "park typo": ("PARK, JONH", "3 ASH ST", {}, [4]),
        "father": ("PARK, JOHN SR", "3 ASH ST", {}, [3]),
        "son": ("PARK, JOHN JR", "3 ASH ST", {}, [3]),
        "helga 1": ("TARNWICK, HELGA", "4 FIR ST", {}, [5]),
        "helga turned": ("HELGA TARNWIK", "4 FIR ST", eastwick, [6]),
        "east 1": ("SMITH, MARIA", "1 MAIN ST", eastwick, [7]),
        "east by zip": ("SMITH, MARIA", "1 MAIN ST", {"zip": "10001-1234"}, [8]),
        "east by town": ("SMITH, MARIA", "1 MAIN ST", eastwick | {"zip": None}, [9]),
        "west 1": ("SMITH, MARIA", "1 MAIN ST", westford, [10]),
    }
    data_dir = write_tables(
        tmp_path,
        real_parties=[
            party(key, 2, name, address_1=street, **locality)
            for key, (name, street, locality, _) in mentions.items()
        ],
        real_legals=[
            legal(key, lot) for key, mention in mentions.items() for lot in mention[-1]
        ],
    )
    party_ids = ids(resolve_party_identities(spark, data_dir))
    assert get_same_party_pairs(party_ids) == get_same_party_pairs(
        {key: key.split()[0] for key in mentions}
    )


def test_broken_chain_flags_different_names_but_not_typos(spark, tmp_path):
    expected = {
        "LIU, IAN": 1,
        "LEE, IVAN": 1,
        "LEE, ANMA": 0,
        "LEE, NANA": 0,
        "Anna Lee": 0,
    }
    tables = defaultdict(list)
    for lot, seller in enumerate(expected, 1):
        tables["real_master"] += [
            master(f"first {lot}", day="2001-01-01"),
            master(seller),
        ]
        tables["real_legals"] += [legal(f"first {lot}", lot), legal(seller, lot)]
        tables["real_parties"] += [
            party(f"first {lot}", 2, "LEE, ANNA"),
            party(seller, 1, seller),
        ]
    scored = unusual_deed_scores(spark, write_tables(tmp_path, **tables)).collect()
    assert {
        row[0]: row.broken_chain for row in scored if row[0] in expected
    } == expected


def test_entity_resolution_precision_and_recall_on_noisy_data(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("ABDEGIKLMNORSTU", k=7)) for _ in range(25)]
    mentions, labels = {}, {}
    for person in range(250):
        name = f"{rng.choice(words)}, {rng.choice(words)}"
        homes = [
            (f"{rng.randrange(900)} OAK ST", rng.randrange(1, 900)) for _ in range(2)
        ]
        history = [
            homes[0],
            homes[0],
            (homes[1][0], homes[0][1]),
            homes[1],
            (None, homes[1][1]),
        ]
        for i, (address, lot) in enumerate(history):
            pos = rng.randrange(7)
            noisy_name = rng.choice(
                [name] * 8 + [name.title(), name[:pos] + "X" + name[pos + 1 :]]
            )
            mentions[f"{person}-{i}"], labels[f"{person}-{i}"] = (
                noisy_name,
                address,
                lot,
            ), person

    resolved_df = resolve_party_identities(
        spark, write_tables(tmp_path, **make_mention_tables(mentions))
    )
    predicted_pairs = get_same_party_pairs(ids(resolved_df))
    true_pairs = get_same_party_pairs(labels)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_only_larger_cluster_keeps_party_id_after_split(spark):
    schema = (
        "doc_group string, document_id string, party_type long, name string, address_1 string, "
        "party_id string"
    )

    def make_df(*party_ids: str):
        return build_report(
            spark,
            [
                ("real", key, 1, "N", None, party_id)
                for key, party_id in zip("abcd", party_ids)
            ],
            schema,
        )

    stable_ids = ids(
        preserve_party_ids(
            make_df("y", "y", "x", "y"), earlier=make_df("x", "x", "x", "z")
        )
    )
    assert stable_ids["a"] == stable_ids["b"] == stable_ids["d"] == "x"
    assert stable_ids["c"] not in ("x", "z")


def test_injected_fraud_cases_score_highest_and_report_reasons(spark, tmp_path):
    rng = random.Random(4)
    tables = defaultdict(list)

    def add_deed(key, lot, day, seller, buyer, price, address=None):
        tables["real_master"].append(master(key, day=day, doc_amount=price))
        tables["real_legals"].append(legal(key, lot))
        tables["real_parties"] += [
            party(key, 1, seller),
            party(key, 2, buyer, address_1=address),
        ]

    for lot in range(1, 41):
        tables["tax_lots"].append(make_tax_lot(lot, assesstot=50_000.0))
        add_deed(
            f"first {lot}",
            lot,
            "2004-03-01",
            "BUILDER",
            f"OWNER {lot}",
            rng.uniform(4e5, 6e5),
        )
        if lot <= 3:
            add_deed(
                f"theft {lot}",
                lot,
                "2010-03-01",
                "IMPOSTOR",
                f"SHELL {lot} LLC",
                2e4,
                "1 DROP BOX",
            )
        else:
            seller = "AN HEIR" if lot == 4 else f"OWNER {lot}"
            add_deed(
                f"sale {lot}",
                lot,
                "2010-03-01",
                seller,
                f"BUYER {lot}",
                rng.uniform(4e5, 6e5),
            )
    add_deed("flip", 5, "2010-04-01", "Buyerr 5.", "NEXT BUYER", 5e5)
    tables["real_master"].append(master("bare"))

    scored = unusual_deed_scores(spark, write_tables(tmp_path, **tables)).collect()
    ranked = sorted(scored, key=lambda row: -row.score)
    reasons = {row.document_id: row.reasons for row in scored}
    assert len(scored) == len(reasons) == 82 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.document_id for row in ranked[:3]} == {"theft 1", "theft 2", "theft 3"}
    assert reasons["theft 1"] == ["broken_chain", "odd_price", "buyer_network"]
    assert (reasons["sale 4"], reasons["flip"], reasons["bare"]) == (
        ["broken_chain"],
        ["quick_resale"],
        [],
    )
