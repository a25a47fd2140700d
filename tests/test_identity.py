"""Tests for identity resolution, using synthetic accounts with known ground truth."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from smeltery.identity import duplicates, golden, queries
from smeltery.plans.current import current_orders
from smeltery.storage.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.rows import (
    customer,
    customers,
    december,
    order,
    orders,
    purchase,
    table,
    user,
    write_tables,
)


def make_named_customer(
    customer_id: str | None, name: str, email: str | None, **overrides
) -> dict:
    first_name, last_name = name.split("/")
    return customer(
        customer_id,
        email,
        first_name=first_name,
        last_name=last_name or None,
        **overrides,
    )


@pytest.fixture(scope="module")
def identified(spark):
    raw_customers = [
        make_named_customer("eva1", "Éva/Brück", "eva@shop.example"),
        make_named_customer("eva1", "Éva/", "no address", updated_at=december(9)),
        make_named_customer("eva2", " Eva /Bruck", "eva@shop.exampl"),
        make_named_customer("jon1", "Jon/Reed", "reed@shop.example"),
        make_named_customer("jon2", "John/Reed", "reed@shop.example"),
        make_named_customer("jon's wife", "Mia/Reed", "reed@shop.example"),
        make_named_customer("namesake", "Jon/Reed", "another@post.example"),
        make_named_customer("nameless", " /", None),
        *(
            make_named_customer(f"guest{i}", "Walk/In", golden.PLACEHOLDER_EMAILS[0])
            for i in range(3)
        ),
        *(
            make_named_customer(f"seller{i}", "Re/Seller", "seller@shop.example")
            for i in range(51)
        ),
        *(
            make_named_customer(None, "Jon/Reed", None, created_at=december(day))
            for day in (1, 2)
        ),
    ]
    csv_customers = [
        make_named_customer(
            "eva1", "Éva/Lind", "eva.lind@post.example", updated_at=december(5)
        )
    ]
    users = [
        user(1, "BRUCK, Eva", " EVA@shop.example "),
        user(2, "Mia Stone", "reed@shop.example"),
        user(3, None),
    ]
    source_dfs = (
        customers(spark, *raw_customers),
        customers(spark, *csv_customers),
        table(spark, "db_users", users),
    )
    return materialize(golden.with_person_id(golden.build_person_records(*source_dfs)))


def test_linking_accounts_requires_both_name_and_email_match(identified):
    links = {
        account: person_id
        for account, person_id in collect_sorted_rows(
            identified, "account", "person_id"
        )
        if account != person_id
    }
    assert links == {
        "customer:eva2": "customer:eva1",
        "user:1": "customer:eva1",
        "customer:jon2": "customer:jon1",
        "user:2": "customer:jon's wife",
        **{f"customer:seller{i}": "customer:seller0" for i in range(1, 51)},
    }


def test_golden_records_use_latest_valid_values_and_cover_all_source_records(
    identified,
):
    golden_records = {
        row.person_id: row for row in golden.build_golden_records(identified).collect()
    }
    eva = golden_records["customer:eva1"]
    assert (eva.name, eva.email, eva.n_accounts, eva.n_records) == (
        "Éva Lind",
        "eva.lind@post.example",
        3,
        5,
    )
    assert eva.sources == "raw_customers,customer_csv_lines,db_users"
    assert (
        sum(row.n_records for row in golden_records.values())
        == identified.count()
        == 68
    )
    assert (
        sum(person_id.startswith("unidentified:") for person_id in golden_records) == 2
    )


def test_lifetime_value_aggregates_across_linked_accounts(spark, identified):
    links_df = identified.select("account", "person_id").distinct()
    raw_orders_df = orders(
        spark,
        order("R1", "eva1"),
        order("R1", "eva1"),
        order("R2", "eva2"),
        order("R3", "1"),
    )
    db_orders_df = table(
        spark,
        "db_orders",
        [purchase(1), purchase(2, amount=Decimal(-5)), purchase(3, None)],
    )
    ltv_rows = collect_sorted_rows(
        golden.compute_person_lifetime_value(
            links_df, current_orders(raw_orders_df), db_orders_df
        )
    )
    assert [row for row in ltv_rows if row[2:] != (0, 0, 0)] == [
        ("customer:1", 1, 1, 0, 10),
        ("customer:eva1", 3, 2, 1, pytest.approx(29.99)),
        (golden.UNATTRIBUTED, 0, 0, 1, 9.99),
    ]
    assert sum(n_accounts for _, n_accounts, *_ in ltv_rows) == links_df.count() + 1


def test_links_synthetic_accounts_across_sources_with_high_precision_and_recall(
    spark, tmp_path
):
    rng = random.Random(1)
    raw_customers = []
    users = []
    ground_truth = {}

    def generate_word() -> str:
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))

    def add_noise(text: str) -> str:
        pos = rng.randrange(5)
        return (
            text[:pos] + "x" + text[pos + 1 :]
            if rng.random() < 0.1
            else rng.choice([text, text.upper()])
        )

    given_names, surnames = ([generate_word() for _ in range(15)] for _ in range(2))
    for person in range(300):
        name = (rng.choice(given_names), rng.choice(surnames))
        email = f"{generate_word()}{generate_word()}@post.example"
        for account_index in range(rng.randint(1, 2)):
            raw_customers.append(
                make_named_customer(
                    f"{person}-{account_index}",
                    add_noise("/".join(name)),
                    add_noise(email),
                )
            )
            ground_truth[f"customer:{person}-{account_index}"] = person
        users.append(user(person, add_noise(" ".join(name)), add_noise(email)))
        ground_truth[f"user:{person}"] = person
    raw_orders = [order(f"R{n}", f"{n}-1") for n in range(300)]
    db_orders = [purchase(n, n) for n in range(9)]
    data_dir = write_tables(
        tmp_path,
        raw_customers=raw_customers,
        db_users=users,
        raw_orders=raw_orders,
        db_orders=db_orders,
    )

    def get_linked_pairs(person_by_account: dict) -> set:
        accounts_by_person = defaultdict(list)
        for account, person in sorted(person_by_account.items()):
            accounts_by_person[person].append(account)
        return {
            pair
            for accounts in accounts_by_person.values()
            for pair in combinations(accounts, 2)
        }

    links = dict(collect_sorted_rows(queries.customer_account_links(spark, data_dir)))
    true_positives = len(get_linked_pairs(links) & get_linked_pairs(ground_truth))
    assert (
        true_positives / len(get_linked_pairs(links)) > 0.99
        and true_positives / len(get_linked_pairs(ground_truth)) > 0.9
    )
    golden_df = queries.customer_golden_records(spark, data_dir)
    assert collect_sorted_rows(golden_df, "person_id") == [
        (person_id,) for person_id in sorted(set(links.values()))
    ]
    ltv_rows = collect_sorted_rows(
        queries.person_lifetime_value(spark, data_dir), "lifetime_value"
    )
    assert sum(value for (value,) in ltv_rows) == pytest.approx(300 * 10 + 9 * 9.99)


def test_shared_email_links_at_most_fifty_customers(spark):
    rows = [
        customer(f"{size}-{i}", f"{size}@shop.example")
        for size in (50, 51)
        for i in range(size)
    ]
    sizes = collect_sorted_rows(
        duplicates.cluster_by_shared_email(customers(spark, *rows, *rows)),
        "cluster_size",
    )
    assert sizes == [(1,)] * 51 + [(50,)] * 50
