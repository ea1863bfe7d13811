"""Worked menu cases, and loading menu tables from CSV. All rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from banqueteer.operators import menus
from banqueteer.schemas import DISHES_MASTER, MENU_CATALOG, MENU_ITEMS, PACKAGE_CONSTRUCTS
from banqueteer.sources.csv import load_menu_csv, load_menu_tables


@pytest.fixture(scope="module")
def tables(spark):
    dishes = spark.createDataFrame(
        [("D1", "Paneer Tikka", "Appetizers", None, None, True, False, False, None, 120, 250, None, True)],
        DISHES_MASTER)
    catalog = spark.createDataFrame(
        [("BLR3", "Bengaluru", "Lotus", "Evening", "Breads", 1, None),
         ("KUM", "Kumbakonam", "Lotus", "Evening", "Appetizers", 2, None),
         ("KUM", "Kumbakonam", "Lotus", "BreakfastMeeting", "Eggs", 3, None)], MENU_CATALOG)
    quotas = spark.createDataFrame(
        [("Bengaluru", "Lotus", "Evening", "Gold", "Breads", 0, 0, 2, None),
         ("Bengaluru", "Lotus", "Evening", "Gold", "Soups", 1, 1, 3, None),
         ("Kumbakonam", "Lotus", "Evening", "Gold", "Appetizers", 2, 1, 3, None),
         ("Kumbakonam", "Lotus", "BreakfastMeeting", "Silver", "Eggs", 1, 0, 1, None)], PACKAGE_CONSTRUCTS)
    items = spark.createDataFrame(
        [("KUM", "Lotus", "Evening", "Appetizers", "D1", "Non-Veg", True),
         ("KUM", "Lotus", "Evening", "Appetizers", "D9", "Veg", True)], MENU_ITEMS)
    return dishes, catalog, quotas, items


def _keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validations(tables):
    dishes, catalog, quotas, items = tables
    assert _keys(menus.veg_only_quotas(quotas), "city", "category") == [("Kumbakonam", "Appetizers")]
    assert _keys(menus.breakfast_eggs(quotas), "city", "category") == [("Kumbakonam", "Eggs")]
    assert _keys(menus.uncatalogued_categories(quotas, catalog), "city", "category") == [("Bengaluru", "Soups")]
    assert len(_keys(menus.uncatalogued_categories(quotas, catalog, "code_like_city"), "city")) == 4
    assert _keys(menus.quota_totals(quotas), "category") == [("Soups",)]
    assert _keys(menus.category_coverage(quotas), "meal_period", "package", "categories") == [
        ("BreakfastMeeting", "Silver", 1), ("Evening", "Gold", 3)]
    assert _keys(menus.veg_only_items(items, catalog), "dish_id", "reason") == [("D1", "non_veg")]
    assert _keys(menus.orphan_items(items, dishes), "dish_id") == [("D9",)]
    assert _keys(menus.dish_pool(items), "dish_id") == [("D1",), ("D9",)]


def test_options_rotate_through_the_pool(spark):
    dishes = spark.createDataFrame(
        [(f"D{i}", f"Dish {i}", "Mains", None, None, True, False, i == 2, None, None, 100 * i, None, i != 5)
         for i in range(1, 7)], DISHES_MASTER)
    catalog = spark.createDataFrame([("H1", "Town", "Lotus", "Evening", "Mains", 1, None)], MENU_CATALOG)
    quotas = spark.createDataFrame([("Town", "Lotus", "Evening", "Gold", "Mains", 2, 0, 2, None)],
                                   PACKAGE_CONSTRUCTS)
    items = spark.createDataFrame(
        [("H1", "Lotus", "Evening", "Mains", f"D{i}", "Veg", i != 4) for i in range(1, 7)], MENU_ITEMS)
    picks = menus.compose_options(catalog, quotas, items, dishes)
    # Available, active Veg pool by dish_id: D1, D2, D3, D6 (D4 unavailable, D5 inactive).
    got = sorted((r.option, r.dish_id) for r in picks.collect())
    assert got == [("A", "D1"), ("A", "D2"), ("B", "D3"), ("B", "D6"), ("C", "D1"), ("C", "D2")]
    assert menus.pool_shortfalls(catalog, quotas, items, dishes).count() == 0
    nutrition = {r.option: (r.dishes, r.total_calories, r.allergen_dishes)
                 for r in menus.option_nutrition(picks, dishes).collect()}
    assert nutrition == {"A": (2, 300, 1), "B": (2, 900, 0), "C": (2, 300, 1)}


def test_menu_csv_keeps_empty_quotes_apart_from_null(spark):
    folder = tempfile.mkdtemp(prefix="menu-csv-")
    path = os.path.join(folder, "dishes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("dish_id,dish_name,category,subcategory,cuisine\n")
        f.write('D1,"Dal, Tadka",Mains,,""\n')
        f.write('D2,"Multi\nline",Breads,Naan,North\n')
    rows = {r.dish_id: r for r in load_menu_csv(spark, path, "dishes_master").collect()}
    assert rows["D1"].dish_name == "Dal, Tadka"
    assert rows["D1"].subcategory is None and rows["D1"].cuisine == ""
    assert rows["D2"].dish_name == "Multi\nline"
    # Omitted columns take their defaults.
    assert (rows["D1"].veg_flag, rows["D1"].contains_egg, rows["D1"].active) == (True, False, True)


def test_items_load_only_after_dishes(spark):
    folder = tempfile.mkdtemp(prefix="menu-load-")
    files = {
        "dishes_master": "dish_id,dish_name,category\nD1,Soup,Soups\nD1,Other Soup,Soups\n",
        "menu_catalog": "hotel_code,city,outlet,meal_period,category,display_order\nH1,Town,Lotus,Evening,Soups,1\n",
        "package_constructs": ("city,outlet,meal_period,package,category,veg_count,nonveg_count,total_required\n"
                               "Town,Lotus,Evening,Gold,Soups,1,0,1\n"),
        "menu_items": "hotel_code,outlet,meal_period,category,dish_id,veg_or_nonveg\nH1,Lotus,Evening,Soups,D1,Veg\n",
    }
    paths = {}
    for name, text in files.items():
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    out = os.path.join(folder, "typed")
    report = {r.table_name: r for r in load_menu_tables(spark, paths, out).collect()}
    assert report["dishes_master"].duplicate_keys == 1 and not report["dishes_master"].loaded
    assert not report["menu_items"].loaded and report["menu_catalog"].loaded
    assert sorted(os.listdir(out)) == ["menu_catalog", "package_constructs"]
