"""License scan and language identification on made-up texts."""

from jobsift.llm import language_id, license_scan

SENTENCES = {
    "en": "the house of the old man is on the hill and the road to it was made by them",
    "de": "das alte haus steht auf dem berg und die strasse dorthin wurde von ihnen gebaut nicht schlecht",
    "fr": "la vieille maison est sur la colline et le chemin qui y monte a été construit par eux",
}


def labels(text, **options):
    return license_scan.scan_text(text.encode(), options.get("phrases", license_scan.PHRASES),
                                  options.get("templates", license_scan.TEMPLATES))


def test_phrases_are_counted_with_their_places():
    found = labels("The MIT-License, mit  license; Mit licenses and the Apache\nLicense mit license")
    assert found[:5] == (13, 4, 1, 11, "apache,mit")
    assert labels("no such thing")[1:] == (0, None, None, "", "", 0.0)


def test_templates_take_optional_and_replaceable_regions_only():
    own = (("x", "granted under [[the terms of]] the {{3}} license [[version 2]] without warranty"),)
    for text, accepted in [
        ("granted under the terms of the Big license without warranty", True),
        ("granted under the very big old license version 2 without warranty", True),
        ("granted under the very very big old license without warranty", False),
        ("granted under terms of the big license without warranty", False),
        ("granted under the license without warranty", False),
        ("granted under the big license version 3 without warranty", False),
        ("granted granted under the big license without warranty", True),
    ]:
        assert (labels(text, templates=own, phrases={})[5] == "x") == accepted, text
    assert labels("Released under the terms of the MIT License.")[5] == "mit"


def test_licenses_are_told_apart_by_their_whole_wording():
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    rest = license_scan.ISC_DISCLAIMER.replace("[[the]]", "The").replace("[[disclaim]]", "").replace("{{20}}", "the author")
    rest = rest.replace("[[disclaims]]", "disclaims")
    assert labels(f"{grant}. {rest}")[5:] == ("0bsd", 1.0)
    assert labels(f"{grant}, provided that the above copyright notice and this permission notice appear in all copies. {rest}")[5] == "isc"
    mit = next(t for _, t in license_scan.TEMPLATES if t.startswith("permission is hereby granted free of charge to any person obtaining a copy of this"))
    mit = mit.replace("[[including the next paragraph]]", "").replace("{{20}}", "the authors").replace("the software to deal", "(the “Software”), to deal")
    assert labels(mit)[5] == "mit" and labels(mit.replace("without restriction", "for private use"))[5:] == ("", 0.0)


def test_notices_of_long_licenses():
    for notice, label in [
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("Licensed under the GNU General Public License, version 2", "gpl,gpl-2.0"),
        ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
         "version 2.1 of the License, or (at your option) any later version.", "gpl,lgpl-2.1-or-later"),
    ]:
        assert labels(notice)[5:] == (label, 1.0)
    whole = dict(license_scan.whole_texts())
    assert labels(whole["mpl-2.0"], phrases={})[5] == "mpl-2.0"
    assert labels(whole["mpl-2.0"].replace("royalty", "fee"), phrases={})[5] == ""


def test_every_row_gets_its_licenses(odd_documents, no_documents):
    rows = license_scan.scan_licenses(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.labels == "" for r in rows)
    assert [r.n_words for r in rows][:5] == [0, 0, 0, 1, 2]
    assert license_scan.scan_licenses(no_documents).count() == 0


def training(spark):
    rows = [(i, " ".join(s.split()[i % 5 :]), lang) for lang, s in SENTENCES.items() for i in range(20)]
    return spark.createDataFrame(rows + [(99, None, "fr"), (None, "hello", None)], "doc_id long, text string, lang string")


def test_languages_of_unseen_sentences(spark, odd_documents):
    learned = language_id.identifier(language_id.language_profiles(training(spark)))
    assert learned.identify("The man and the road")[0] == "en"
    assert learned.identify("Die Strasse und das Haus")[0] == "de"
    assert learned.identify("le chemin et la maison")[0] == "fr"
    rows = language_id.identify_languages(odd_documents, learned).collect()
    undetermined = [r.lang_pred == "und" for r in rows]
    assert undetermined == [not any(c.isalpha() for c in r.text or "") for r in odd_documents.collect()]
    assert all(0 <= r.score <= 1 for r in rows)


def test_profiles_are_learned_from_all_labelled_documents(spark):
    rare = "bcdfghjklmnpqrstvwxz"
    rows = [(i, rare[i // 200] if i % 200 == 0 else "a", "en") for i in range(200 * len(rare))]
    learned = language_id.language_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {ord(letter) for letter in "a" + rare} <= {r.gram for r in learned.collect()}


def test_without_labels_nothing_is_determined(odd_documents, no_documents):
    learned = language_id.identifier(language_id.language_profiles(no_documents))
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents, learned).collect()} == {"und"}


def test_out_of_place_distance_equals_a_plain_count(spark):
    profiles = language_id.language_profiles(training(spark)).collect()
    learned = language_id.Identifier([tuple(r) for r in profiles], language_id.PROFILE)
    own = language_id.ranked(*language_id.grams("the old house"), language_id.PROFILE)
    distance = {}
    for lang in SENTENCES:
        ranks = {r.gram: r["rank"] for r in profiles if r.lang == lang}
        distance[lang] = sum(abs(ranks[int(g)] - i) if int(g) in ranks else language_id.PROFILE for i, g in enumerate(own))
    best = min(distance, key=distance.get)
    assert learned.identify("the old house") == (best, 1 - distance[best] / (language_id.PROFILE * len(own)))
