"""Six synthetic raw orders (one invalid) whose dashboard metrics can be computed by hand."""

from pathlib import Path

RAW_EXTRACTS = {
    "orders": """\
id,user_id,pile_id,status,created_at,started_at,ended_at,\
energy_kwh,amount,occupancy_fee,platform,soc
1,1,1,completed,2026-09-11 07:55:00,2026-09-11 08:00:00,2026-09-11 09:00:00,10,20,2,android,10
2,1,2,completed,2026-09-13 08:10:00,,,5,11,0,Android,50
3,2,3,charging,2026-09-13T12:00:00Z,,,2,0,0,,
4,2,3,cancelled,2026-09-13 20:00:00,,,0,0,0,,
5,3,3,reserved,2026-09-13 20:00:00,,,0,0,0,,
6,3,3,completed,2026-09-13 20:00:00,,,-1,0,0,,
""",
    "stations": 'id,name,address,city\n1,"North|""A""\ngate",a,北京\n2,South,b,深圳\n',
    "piles": "id,station_id,type\n1,1,fast\n2,1,fast\n3,2,slow\n",
    "users": "id\n1\n2\n3\n",
}


def write_raw_extracts(output_dir: Path, **overrides: str) -> str:
    for name, csv_text in (RAW_EXTRACTS | overrides).items():
        (output_dir / name).mkdir(parents=True, exist_ok=True)
        (output_dir / name / "part.csv").write_text(csv_text, encoding="utf-8")
    return str(output_dir)
