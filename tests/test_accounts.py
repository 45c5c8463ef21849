from reelwright.operators import accounts
from reelwright.plans.accounts import login_history_pages, random_id_sample
from reelwright.sources.store import NULL_PARTITION, Store
from tests.builders import NOW, ago
from tests.comparison import source_rows, values


def test_full_access_requires_exact_admin_role_or_superuser_flag(table):
    rows = [
        {"role_names": ["b", None, "admin", "b"]},
        {"role_names": ["Admin", None]},
        {"is_superuser": True},
    ]
    assert values(
        accounts.permissions(table("accounts", rows)),
        "user_id",
        "role_list",
        "has_full_access",
    ) == [
        ("u0", ["admin", "b"], True),
        ("u1", ["Admin"], False),
        ("u2", [], True),
    ]


def test_login_history_is_partitioned_by_year_and_idempotent(
    spark, make_source, target_dir
):
    logins = [{"login_id": "c"}, None, {"login_id": "b", "created_at": ago(days=365)}]
    logins.append({"login_id": "a", "created_at": NOW})
    source = make_source(accounts=[{"logins": logins}, {"logins": []}, {}])
    for _ in range(2):
        pages_df = login_history_pages(spark, source, target_dir, page_size=2)
        assert values(pages_df, "login_id", "page_no", "login_year") == [
            ("a", 1, 2025),
            ("b", 1, 2024),
            ("c", 2, None),
        ]
    assert Store(spark, target_dir).partitions("login_history") == {
        "2024",
        "2025",
        NULL_PARTITION,
    }


def test_shared_address_groups_ignore_gateway_and_blank_ips(table):
    ips_per_user = [
        ["a", "a", "gate"],
        ["a", "b", "gate"],
        ["b"],
        ["gate", "", None],
        ["", None],
        [],
    ]
    accounts_df = table(
        "accounts",
        [
            {"logins": [{"ip_address": ip} for ip in user_ips]}
            for user_ips in ips_per_user
        ],
    )
    groups = values(
        accounts.shared_address_groups(accounts_df, gateway_users=2),
        "user_id",
        "group_id",
        "group_size",
    )
    assert [group for _, *group in groups] == 3 * [["u0", 3]] + [
        ["u3", 1],
        ["u4", 1],
        ["u5", 1],
    ]


def test_samples_user_and_film_ids_without_replacement(spark, source_dir):
    sample = values(random_id_sample(spark, source_dir), "kind", "draw_no", "drawn_id")
    for kind, table_name in {"user": "accounts", "film": "films"}.items():
        source_ids = {row[f"{kind}_id"] for row in source_rows(source_dir, table_name)}
        draw_no_by_id = {
            drawn_id: draw_no
            for sample_kind, draw_no, drawn_id in sample
            if sample_kind == kind
        }
        assert list(draw_no_by_id.values()) == list(
            range(1, min(500, len(source_ids)) + 1)
        )
        assert draw_no_by_id.keys() <= source_ids
