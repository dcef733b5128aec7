"""End-to-end runs writing real files, read back and checked byte for byte."""

import glob
import json
import os


from contactflow.operators.shape import CONTACT_COLUMNS, PROTECTED
from contactflow.plans import jobs
from contactflow.sinks.files import write_csv, write_lines, write_records
from contactflow.plans.diagnostics import join_match_summary
from contactflow.plans.export import first_profiles, joined_records
from contactflow.plans.lines import profile_rejects, validation, write_annotated
from contactflow.plans.outputs import export_run_outputs
from contactflow.plans.recovery import run_recovery
from contactflow.sources.files import landed_from_files, read_lines, read_lines_skip_header
from tests.helpers import IDENTITY_HEADER, PROFILE_HEADER, landed
from tests.test_join import golden_inputs


def part_lines(folder, pattern="part-*"):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def csv_body(folder, header):
    lines = part_lines(folder)
    return [line for line in lines if line != header], [line for line in lines if line == header]


def test_golden_export(spark, workdir):
    identity, profiles = golden_inputs(spark)
    out = os.path.join(workdir, "export")
    result = jobs.run_export(spark, identity, profiles, out)
    assert len(part_lines(result.paths["valid"])) == 3
    assert sorted(line.split(",")[0] for line in part_lines(result.paths["invalid"])) == ["finch52", "lark300"]
    joined = [json.loads(x) for x in part_lines(result.paths["joined"])]
    assert sorted(j["attr1"] for j in joined) == ["east", "ferry", "ferry"]
    body, headers = csv_body(result.paths["contacts_csv"], ",".join(CONTACT_COLUMNS))
    filler = ",".join(["NONE"] * 8)
    assert len(headers) == 1 and sorted(body) == [
        f"NONE,true,NONE,i-okoro@post.example.net,{filler},1,Ilse,Okoro,NONE,+1 303-555-0160,NONE,NONE",
        f"NONE,true,NONE,noor@post.example.net,{filler},1,Noor,Okoro,NONE,+1 303-555-0160,NONE,NONE",
        f"NONE,true,NONE,udo.lind@works.example.org,{filler},,Udo,Lind,NONE,,NONE,NONE",
    ]
    phones, phone_headers = csv_body(result.paths["phones_csv"], "phone_number,phone_type")
    assert len(phone_headers) == 1 and sorted(phones) == ["+1 303-555-0160,mobile", "+1 303-555-0160,mobile", ",mobile"]
    contacts = [json.loads(x) for x in part_lines(result.paths["contacts"])]
    assert sorted(c["first_name"] for c in contacts) == ["Ilse", "Noor", "Udo"]


def test_empty_invalid_output_exists(spark, workdir):
    identity = landed(spark, {"a.csv": [IDENTITY_HEADER, "k1,A,B,a@b.co,1,x"]})
    paths = jobs.write_validation(identity, os.path.join(workdir, "v"))
    assert os.path.isdir(paths["invalid"]) and part_lines(paths["invalid"]) == []


def test_header_only_inputs(spark, workdir):
    identity = landed(spark, {"a.csv": [IDENTITY_HEADER]})
    profiles = landed(spark, {"b.csv": [PROFILE_HEADER]}, first_id=10)
    result = jobs.run_export(spark, identity, profiles, os.path.join(workdir, "e"))
    body, headers = csv_body(result.paths["contacts_csv"], ",".join(CONTACT_COLUMNS))
    assert body == []


def test_csv_cells_kept_exactly(spark, workdir):
    df = spark.createDataFrame([("   ", "", 'a"b', "x,y", None, "c\rd", "e\nf")],
                               "a string, b string, c string, d string, e string, f string, g string")
    path = write_csv(df, os.path.join(workdir, "c"))
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    content = "".join(open(p, encoding="utf-8", newline="").read() for p in parts)
    assert content == 'a,b,c,d,e,f,g\n   ,,"a""b","x,y",,"c\rd","e\nf"\n'


def test_csv_folder_is_one_file_when_concatenated(spark, workdir):
    df = spark.range(0, 50, 1, 5).selectExpr("cast(id as string) as n")
    path = write_csv(df, os.path.join(workdir, "many"))
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    lines = "".join(open(p, encoding="utf-8").read() for p in parts).splitlines()
    assert lines[0] == "n" and sorted(lines[1:], key=int) == [str(i) for i in range(50)]
    empty = write_csv(df.filter("n = 'none'"), os.path.join(workdir, "none"))
    assert part_lines(empty) == ["n"]


def test_protected_export_same_token_everywhere(spark, workdir):
    identity, profiles = golden_inputs(spark)
    # A key made up for the test (bytes 0..31).
    keys = spark.createDataFrame([(1, "AAECAwQFBgcICQoLDA0ODxAREhMUFRYXGBkaGxwdHh8=", None, None)],
                                 "key_id long, key_b64 string, created_at timestamp, retired_at timestamp")
    result = jobs.run_export(spark, identity, profiles, os.path.join(workdir, "p"), PROTECTED, keys)
    assert "phones_csv" not in result.paths
    joined = {json.loads(x)["email"] for x in part_lines(result.paths["joined"])}
    contacts = [json.loads(x) for x in part_lines(result.paths["contacts"])]
    assert {c["email"] for c in contacts} == joined and all(t.startswith("gAAAAA") for t in joined)
    assert all(c["state"] == " " and c["locale"] == "    " for c in contacts)
    body, _ = csv_body(result.paths["contacts_csv"], ",".join(CONTACT_COLUMNS))
    assert all(line.startswith("   ,true,  ,") for line in body) and sum('"[{""phone_number"":' in line for line in body) >= 2
    # The plain-text stage-one outputs are unchanged.
    assert len(part_lines(result.paths["valid"])) == 3


def test_stage_by_stage_equals_one_shot(spark, workdir):
    identity, profiles = golden_inputs(spark)
    one = jobs.run_export(spark, identity, profiles, os.path.join(workdir, "one"))
    joined = jobs.write_joined(identity, profiles, os.path.join(workdir, "two"))
    staged = jobs.run_stage_from_joined(spark, joined, os.path.join(workdir, "three"))
    headers = {",".join(CONTACT_COLUMNS), "phone_number,phone_type"}
    for name in ("contacts", "phones", "contacts_csv", "phones_csv"):
        a = [line for line in part_lines(one.paths[name]) if line not in headers]
        b = [line for line in part_lines(staged.paths[name]) if line not in headers]
        assert sorted(a) == sorted(b) and a


def test_resume_is_idempotent(spark, sf_small, workdir):
    staged = spark.read.parquet(os.path.join(sf_small, "staged_records.parquet"))
    out = os.path.join(workdir, "resume")
    jobs.run_resume(spark, staged, out)
    first = sorted(part_lines(os.path.join(out, "contacts_csv"), "run_id=*/part-*"))
    jobs.run_resume(spark, staged, out)
    second = sorted(part_lines(os.path.join(out, "contacts_csv"), "run_id=*/part-*"))
    assert first == second and first
    runs = {r.run_id for r in staged.select("run_id").distinct().collect()}
    assert {os.path.basename(p)[len("run_id="):] for p in glob.glob(os.path.join(out, "contacts_csv", "run_id=*"))} == runs
    for name in ("contact_records", "phones_csv", "quarantine"):
        files = sorted(glob.glob(os.path.join(out, name, "run_id=*", "part-*")))
        lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
        assert len(lines) == len(part_lines(os.path.join(out, name), "run_id=*/part-*"))


def test_resume_completes_half_written_outputs(spark, sf_small, workdir):
    staged_df = spark.read.parquet(os.path.join(sf_small, "staged_records.parquet"))
    whole, out = os.path.join(workdir, "whole"), os.path.join(workdir, "stopped")
    jobs.run_resume(spark, staged_df, whole)
    names = ("contact_records", "phone_records", "quarantine", "phones_csv", "contacts_csv")

    def lines(folder, name):
        return sorted((r.run_id, r.value) for r in spark.read.text(os.path.join(folder, name)).select("run_id", "value").collect())

    # As left by a write that stopped after it had committed one record, and one run's header with a row.
    run, line = lines(whole, "contact_records")[0]
    csv = [value for r, value in lines(whole, "contacts_csv") if r == run and value != ",".join(CONTACT_COLUMNS)]
    for name, held in (("contact_records", [line]), ("contacts_csv", [",".join(CONTACT_COLUMNS), csv[0]])):
        os.makedirs(os.path.join(out, name, f"run_id={run}"))
        with open(os.path.join(out, name, f"run_id={run}", "part-00000-stopped.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(f"{x}\n" for x in held))
    jobs.run_resume(spark, staged_df, out)
    assert all(lines(out, name) == lines(whole, name) for name in names) and lines(out, "contacts_csv")
    files = sorted(glob.glob(os.path.join(out, "*", "run_id=*", "part-*")))
    jobs.run_resume(spark, staged_df, out)
    assert sorted(glob.glob(os.path.join(out, "*", "run_id=*", "part-*"))) == files


def test_raw_files_skip_exactly_one_header(spark, workdir):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(IDENTITY_HEADER + "\nk1,A,B,a@b.co,1,x\n" + IDENTITY_HEADER + "\nk2,C,D,c@d.co,2,y\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write(IDENTITY_HEADER + "\nk3, E ,F,\"q,r\",3,\n")
    lines = sorted(r.line for r in read_lines_skip_header(spark, os.path.join(folder, "*.csv")).collect())
    assert lines == sorted([IDENTITY_HEADER, "k1,A,B,a@b.co,1,x", "k2,C,D,c@d.co,2,y", 'k3, E ,F,"q,r",3,'])
    assert read_lines(spark, os.path.join(folder, "*.csv")).count() == 6


def test_lines_and_records_round_trip(spark, workdir):
    # Made-up names with an apostrophe and non-ASCII letters.
    df = spark.createDataFrame([("O'Brien,José",), ("  padded  ",), ("",)], "text string")
    path = write_lines(df, os.path.join(workdir, "l"))
    assert sorted(part_lines(path)) == sorted(["O'Brien,José", "  padded  ", ""])
    rec = spark.createDataFrame([("O'Brien", "José", None)], "a string, b string, c string")
    rpath = write_records(rec, os.path.join(workdir, "r"))
    assert [json.loads(x) for x in part_lines(rpath)] == [{"a": "O'Brien", "b": "José"}]
    assert "José" in part_lines(rpath)[0]


def test_queries_run_on_raw_landed_files(spark, workdir):
    # Made-up people, written as landed CSV files (one with CRLF ends).
    folder = os.path.join(workdir, "files")
    os.makedirs(os.path.join(folder, "identity"))
    os.makedirs(os.path.join(folder, "profile"))
    identity_files = {
        "a.csv": [IDENTITY_HEADER, "k1,Ann,Lee,ann@x.co,1,red", "k2,Bo,Ng,bad mail,2,oil", "",
                  IDENTITY_HEADER, "k3,Cy,Ox,cy@y.org,3,tan"],
        "b.csv": [IDENTITY_HEADER, "k1,Di,Po,di@z.net,4,sky"],
    }
    profile_files = {"p.csv": [PROFILE_HEADER, "k1,0,gold,1/1/2020,1,car,+1 1", "k1,1,late,,,bus,+1 2",
                               "k3,1,red,2/2/2020,0,van,+1 3", "short,line"]}
    for kind, files, end in (("identity", identity_files, "\r\n"), ("profile", profile_files, "\n")):
        for name, rows in files.items():
            with open(os.path.join(folder, kind, name), "w", newline="") as fh:
                fh.write(end.join(rows) + end)
    identity = landed_from_files(spark, os.path.join(folder, "identity", "*.csv"))
    profiles = landed_from_files(spark, os.path.join(folder, "profile", "*.csv"))
    assert identity.filter("line_no = 0").count() == 2
    joined = sorted((r.name, r.attr1, r.sex) for r in joined_records(identity, profiles).collect())
    assert joined == [("Ann", "car", "0"), ("Cy", "van", "1"), ("Di", "car", "0")]
    rejects = profile_rejects(profiles).collect()
    assert [r.text for r in rejects] == ["short,line"]
    checked = {r.text: r.is_valid for r in validation(identity).collect()}
    assert checked[IDENTITY_HEADER] is False and checked["k2,Bo,Ng,bad mail,2,oil"] is False


def test_file_order_key_survives_many_splits(spark, workdir):
    folder = os.path.join(workdir, "split")
    os.makedirs(folder)
    lines = [IDENTITY_HEADER] + [f"k{i},N{i},L{i},n{i}@x.co,{i},c" for i in range(300)]
    with open(os.path.join(folder, "big.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = landed_from_files(spark, os.path.join(folder, "*.csv"))
        assert df.rdd.getNumPartitions() > 5
        rows = sorted(df.collect(), key=lambda r: r.line_no)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line for r in rows] == lines
    assert [r.line_no for r in rows].count(0) == 1 and rows[0].line == IDENTITY_HEADER
    assert len({r.line_id for r in rows}) == len(lines)


def test_every_small_file_has_its_own_header(spark, workdir):
    folder = os.path.join(workdir, "small")
    os.makedirs(folder)
    for i in range(60):
        with open(os.path.join(folder, f"{i}.csv"), "w") as fh:
            fh.write(f"{PROFILE_HEADER}\nk{i},1,t,,0,a,+1\nk{i},0,t,,0,b,+2\n")
    df = landed_from_files(spark, os.path.join(folder, "*.csv"))
    assert {r.line for r in df.where("line_no = 0").collect()} == {PROFILE_HEADER}
    assert df.where("line_no = 0").count() == 60 and df.where("line_no > 0").count() == 120


def test_resumed_rows_with_line_feeds_are_written_once(spark, workdir):
    # Made-up records whose names hold line feeds, quotes and a CR.
    values = {c: "v" for c in CONTACT_COLUMNS} | {"first_name": 'An\n"na"\nLee', "last_name": " x\r", "city": ""}
    rows = [(i, "run-1", "contacts", "s", i, None, json.dumps(values | {"email": e})) for i, e in enumerate(["a@b.co", "a@b.co", "\nlast"])]
    staged = spark.createDataFrame(rows, "rec_id long, run_id string, stage string, shard string, line_no long, written_at timestamp, line string")
    out = os.path.join(workdir, "resumed")
    texts = []
    for _ in range(3):
        jobs.run_resume(spark, staged, out)
        files = sorted(glob.glob(os.path.join(out, "contacts_csv", "run_id=*", "part-*")))
        texts.append("".join(open(f, encoding="utf-8", newline="").read() for f in files))
    assert texts[0] == texts[1] == texts[2] and texts[0].count('"An\n""na""\nLee"') == 3


def test_annotated_lines_go_to_two_outputs(spark, workdir):
    identity = landed(spark, {"a.csv": [IDENTITY_HEADER, "k1,A,B,a@b.co,1,x", "k2,A,B,bad,1,x", ""]}, copies={"a.csv": 2})
    out = write_annotated(identity, os.path.join(workdir, "annotated"), "seen")
    assert part_lines(os.path.join(out, "is_valid=true")) == ["k1,A,B,a@b.co,1,x,seen"]
    assert sorted(part_lines(os.path.join(out, "is_valid=false"))) == sorted([IDENTITY_HEADER, "k2,A,B,bad,1,x"])


def test_files_without_arrival_times_are_ordered_by_path(spark, workdir):
    # Made-up profiles; the file that sorts last is written first.
    for name, phone in (("b.csv", "+2"), ("a.csv", "+1")):
        with open(os.path.join(workdir, name), "w", newline="") as fh:
            fh.write(f"{PROFILE_HEADER}\nk1,0,t,,0,a\rb,{phone}\r\nk1,0,t,,0,a,+3\r\n")
    lines = landed_from_files(spark, os.path.join(workdir, "*.csv"), by_arrival=False)
    first = first_profiles(lines).collect()
    assert [(r.attr2, r.attr1) for r in first] == [("+1", "a\rb")]
    ids = [r.line_id for r in lines.orderBy("src_file", "line_no").collect()]
    assert ids == sorted(set(ids)) and len(ids) == 6


def test_counts_of_written_outputs_agree_with_the_summary(spark, sf_small):
    counts = {r.output: r.row_count for r in export_run_outputs(spark, sf_small).collect()}
    summary = join_match_summary(spark, sf_small).first()
    assert counts == {"valid": summary.valid_lines, "invalid": summary.invalid_lines, "rejects": summary.profile_rejects,
                      **dict.fromkeys(("joined", "contacts", "phones"), summary.valid_lines)}


def test_recovery_writes_contacts_and_what_stays_invalid(spark, workdir):
    # Made-up people: a comma in a quoted name, padded e-mails, and an e-mail with a space inside.
    people = ['k1,"Li, Jr.",Ox,li@x.co,1,a', "k2,Bo,Ng, bo@x.co ,1,a", 'k3,"open,Ng,cy@x.co,1,a', "k4,Di,Po,d i@x.co,1,a", "k5,Ed,Ix,ed@x.co,1,a"]
    identity = landed(spark, {"a.csv": [IDENTITY_HEADER, *people]})
    paths = run_recovery(identity, landed(spark, {"b.csv": [PROFILE_HEADER, "k2,0,t,d,1,a,+2"]}, first_id=9000), workdir)
    body, _ = csv_body(paths["contacts_csv"], ",".join(CONTACT_COLUMNS))
    assert sorted(line.split("NONE,")[2].split(",")[0] for line in body) == ["bo@x.co", "li@x.co"]
    assert any('"Li, Jr."' in line for line in body) and any("+2" in line for line in body)
    assert part_lines(paths["invalid"]) == [people[3]]
