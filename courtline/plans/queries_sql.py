"""Plain SQL statements (DuckDB dialect) of what the jobs in ``queries`` return.

Each constant states, in plain SQL over the landed tables registered as views
under their own names, what the job of the same name returns.  The tests run
both and compare.  Fragments ending in ``_CTE`` are shared building blocks.
"""

# Canonical team code of a raw code (the fixed alias table).
def _canonical(expr: str) -> str:
    return (
        f"CASE {expr} WHEN 'BKN' THEN 'BRK' WHEN 'UTAH' THEN 'UTA' WHEN 'SA' THEN 'SAS' "
        f"WHEN 'GS' THEN 'GSW' WHEN 'NY' THEN 'NYK' WHEN 'WSH' THEN 'WAS' WHEN 'PHX' THEN 'PHO' "
        f"WHEN 'NO' THEN 'NOP' WHEN 'CHA' THEN 'CHO' ELSE {expr} END"
    )


def _whole_or_null(col: str) -> str:
    return f"({col} IS NULL OR (regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS INTEGER) IS NOT NULL))"


GAMES_CTE = f"""
sb_latest AS (
  SELECT league, game_date, max(fetched_at) AS f FROM scoreboard_lines GROUP BY league, game_date
), sb_cur AS (
  SELECT DISTINCT s.league, s.game_date, s.table_no, s.line, s.city, s.score
  FROM scoreboard_lines s JOIN sb_latest l
    ON s.league = l.league AND s.game_date = l.game_date AND s.fetched_at = l.f
  WHERE s.table_no % 3 = 0 AND s.table_no < s.n_tables - 3
), sb_coded AS (
  SELECT c.*, {_canonical('m.code')} AS code FROM sb_cur c JOIN team_map m ON c.city = m.city
), games AS (
  SELECT h.league, h.game_date, h.code AS home, a.code AS away, h.score AS home_score, a.score AS away_score
  FROM sb_coded h JOIN sb_coded a
    ON h.league = a.league AND h.game_date = a.game_date AND h.table_no = a.table_no
  WHERE h.line = 1 AND a.line = 0 AND h.score IS NOT NULL AND a.score IS NOT NULL
)"""

TEAM_GAMES_CTE = GAMES_CTE + """,
team_games AS (
  SELECT league, game_date, home AS offense, away AS defense, home_score AS score FROM games
  UNION ALL
  SELECT league, game_date, away AS offense, home AS defense, away_score AS score FROM games
)"""

CURRENT_BOX_CTE = """
box_latest AS (
  SELECT league, game_date, home, max(fetched_at) AS f FROM box_rows GROUP BY league, game_date, home
), box_cur AS (
  SELECT DISTINCT b.* FROM box_rows b JOIN box_latest l
    ON b.league = l.league AND b.game_date = l.game_date AND b.home = l.home AND b.fetched_at = l.f
)"""

_STATS_OK = " AND ".join(_whole_or_null(c) for c in ("pts", "trb", "ast", "stl", "blk", "tov"))
_PLAYED = f"""starters NOT IN ('Reserves', 'Team Totals')
    AND (mp IS NULL OR left(mp, 3) NOT IN ('Did', 'Not'))
    AND {_STATS_OK}"""
_FP = """(10 * coalesce(TRY_CAST(pts AS INTEGER), 0) + 12 * coalesce(TRY_CAST(trb AS INTEGER), 0)
     + 15 * coalesce(TRY_CAST(ast AS INTEGER), 0) + 30 * coalesce(TRY_CAST(blk AS INTEGER), 0)
     + 30 * coalesce(TRY_CAST(stl AS INTEGER), 0) - 10 * coalesce(TRY_CAST(tov AS INTEGER), 0)) / 10.0::DOUBLE"""

PLAYER_GAMES_CTE = TEAM_GAMES_CTE + "," + CURRENT_BOX_CTE + f""",
box_tagged AS (
  SELECT c.*,
    CASE WHEN c.table_no = 0 THEN 'Away' ELSE 'Home' END AS loc,
    CASE WHEN c.table_no = 0 THEN g.away ELSE g.home END AS team,
    CASE WHEN c.table_no = 0 THEN g.home ELSE g.away END AS opp
  FROM box_cur c JOIN games g
    ON c.league = g.league AND c.game_date = g.game_date AND {_canonical('c.home')} = g.home
  WHERE c.table_no = 0 OR c.table_no = c.n_tables // 2
), box_played AS (
  SELECT *, row_number() OVER (PARTITION BY league, game_date, home, table_no, starters ORDER BY row_no) AS rn
  FROM box_tagged WHERE {_PLAYED}
), player_games AS (
  SELECT league, game_date, team, starters AS player, opp, loc, mp,
    coalesce(TRY_CAST(pts AS INTEGER), 0) AS pts, coalesce(TRY_CAST(trb AS INTEGER), 0) AS trb,
    coalesce(TRY_CAST(ast AS INTEGER), 0) AS ast, coalesce(TRY_CAST(stl AS INTEGER), 0) AS stl,
    coalesce(TRY_CAST(blk AS INTEGER), 0) AS blk, coalesce(TRY_CAST(tov AS INTEGER), 0) AS tov,
    {_FP} AS fp
  FROM box_played WHERE rn = 1
), team_totals AS (
  SELECT league, game_date, team, sum(round(fp * 10)::BIGINT) / 10.0::DOUBLE AS fp
  FROM player_games GROUP BY league, game_date, team
), team_game_fp AS (
  SELECT tg.league, tg.game_date, tg.offense, tg.defense, tg.score, t.fp
  FROM team_games tg JOIN team_totals t
    ON tg.league = t.league AND tg.game_date = t.game_date AND tg.offense = t.team
)"""

SCOREBOARD_GAMES = f"WITH {GAMES_CTE} SELECT * FROM games"

TEAM_GAME_ROWS = f"WITH {TEAM_GAMES_CTE} SELECT * FROM team_games"

GAME_COUNT = f"WITH {GAMES_CTE} SELECT league, game_date, count(*) AS games FROM games GROUP BY league, game_date"

TEAM_MEANS = f"""WITH {TEAM_GAMES_CTE},
teams AS (SELECT league, offense AS team FROM team_games UNION SELECT league, defense FROM team_games)
SELECT t.league, t.team,
  (SELECT avg(score) FROM team_games g WHERE g.league = t.league AND g.offense = t.team) AS mean_scored,
  (SELECT avg(score) FROM team_games g WHERE g.league = t.league AND g.defense = t.team) AS mean_allowed
FROM teams t"""

MISSING_DATES = """WITH last AS (
  SELECT league, max(game_date) AS last FROM scoreboard_lines GROUP BY league
), calendar AS (
  SELECT league, CAST(d AS DATE) AS missing_date
  FROM last, generate_series(DATE '2025-10-21', last, INTERVAL 1 DAY) AS s(d)
  WHERE last >= DATE '2025-10-21'
)
SELECT c.league, c.missing_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM scoreboard_lines s WHERE s.league = c.league AND s.game_date = c.missing_date)"""

GAME_HISTORY = f"""WITH {TEAM_GAMES_CTE},
as_of AS (SELECT DISTINCT league, slate_date AS as_of FROM projection_rows)
SELECT a.league, a.as_of, g.game_date, g.offense, g.defense, g.score
FROM as_of a JOIN team_games g ON a.league = g.league
WHERE g.game_date <= a.as_of - 1
  AND g.game_date >= greatest(a.as_of - 16, DATE '2020-12-22')"""

DROP_SUMMARY_ROWS = """SELECT league, game_date, home, fetched_at, table_no, row_no, starters, mp, pts
FROM box_rows WHERE starters NOT IN ('Reserves', 'Team Totals')"""

DROP_INACTIVE = """SELECT league, game_date, home, fetched_at, table_no, row_no, starters, mp
FROM box_rows WHERE mp IS NULL OR left(mp, 3) NOT IN ('Did', 'Not')"""

FANTASY_POINTS = f"""WITH {CURRENT_BOX_CTE}
SELECT league, game_date, home, table_no, row_no, starters, {_FP} AS fp
FROM box_cur WHERE {_PLAYED}"""

BOX_SCORE_ROWS = f"""WITH {GAMES_CTE}, {CURRENT_BOX_CTE}
SELECT c.league, c.game_date, c.home, c.table_no, c.row_no, c.starters,
  CASE WHEN c.table_no = 0 THEN 'Away' ELSE 'Home' END AS loc,
  CASE WHEN c.table_no = 0 THEN g.away ELSE g.home END AS team,
  CASE WHEN c.table_no = 0 THEN g.home ELSE g.away END AS opp
FROM box_cur c JOIN games g
  ON c.league = g.league AND c.game_date = g.game_date AND {_canonical('c.home')} = g.home
WHERE c.table_no = 0 OR c.table_no = c.n_tables // 2"""

INGEST_BOX_SCORES = f"WITH {PLAYER_GAMES_CTE} SELECT * FROM player_games"

BOX_INGEST_QUARANTINE = f"""WITH {GAMES_CTE}, {CURRENT_BOX_CTE},
checked AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM games g WHERE g.league = c.league AND g.game_date = c.game_date AND g.home = {_canonical('c.home')}
  ) AS has_game
  FROM box_cur c WHERE c.starters NOT IN ('Reserves', 'Team Totals')
)
SELECT league, game_date, home, table_no, row_no, starters, mp,
  CASE WHEN NOT has_game THEN 'no_game' ELSE 'bad_stats' END AS reason
FROM checked
WHERE NOT has_game
   OR ((mp IS NULL OR left(mp, 3) NOT IN ('Did', 'Not')) AND NOT ({_STATS_OK}))"""

LATEST_BOX_PAGES = f"""WITH {CURRENT_BOX_CTE}
SELECT league, game_date, home, table_no, row_no, n_tables, starters, mp, pts, trb, fetched_at FROM box_cur"""

STAT_RANGE = f"""WITH {PLAYER_GAMES_CTE}
SELECT league, game_date, team, player, opp, loc, fp FROM player_games
WHERE game_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-15'"""

TEAM_FP_TOTALS = f"WITH {PLAYER_GAMES_CTE} SELECT * FROM team_totals"

TEAM_GAME_FP = f"WITH {PLAYER_GAMES_CTE} SELECT * FROM team_game_fp"

TEAM_FP_ALLOWED = f"""WITH {PLAYER_GAMES_CTE},
teams AS (SELECT league, offense AS team FROM team_game_fp UNION SELECT league, defense FROM team_game_fp)
SELECT t.league, t.team,
  (SELECT avg(fp) FROM team_game_fp g WHERE g.league = t.league AND g.offense = t.team) AS fp_scored,
  (SELECT avg(fp) FROM team_game_fp g WHERE g.league = t.league AND g.defense = t.team) AS fp_allowed
FROM teams t"""


def _name_key(raw: str) -> str:
    """Join key of a name expression, given the alias table joined as ``al``."""
    s = f"strip_accents(coalesce(al.name, {raw}))"
    parts = f"string_split({s}, ' ')"
    return (
        f"CASE WHEN len({parts}) >= 2 THEN replace({parts}[1], '.', '') || ' ' || {parts}[2] "
        f"ELSE replace({s}, '.', '') END"
    )


def _pieces(cell: str) -> str:
    return f"list_filter(list_transform(string_split({cell}, chr(10)), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> '')"


_SALARY = (
    "CASE WHEN regexp_full_match(replace(substr(cost, 2), ',', ''), '[+-]?[0-9]+') "
    "THEN TRY_CAST(replace(substr(cost, 2), ',', '') AS INTEGER) END"
)

POOL_CTE = f"""
proj_latest AS (
  SELECT league, slate_date, max(fetched_at) AS f FROM projection_rows GROUP BY league, slate_date
), proj_cur AS (
  SELECT p.*, {_pieces('p.player')} AS pieces FROM projection_rows p JOIN proj_latest l
    ON p.league = l.league AND p.slate_date = l.slate_date AND p.fetched_at = l.f
  WHERE p.player IS NOT NULL AND p.fp IS NOT NULL AND p.cost IS NOT NULL AND p.value IS NOT NULL
    AND p.minutes IS NOT NULL AND p.pts IS NOT NULL AND p.reb IS NOT NULL AND p.ast IS NOT NULL
    AND p.stl IS NOT NULL AND p.blk IS NOT NULL AND p.tov IS NOT NULL
), pool AS (
  SELECT league, slate_date, pieces[2] AS player, pieces[3] AS pos, pieces[6] AS team, pieces[4] AS opp,
    pieces[7] AS game, TRY_CAST(fp AS DOUBLE) AS fp, {_SALARY} AS cost,
    TRY_CAST(value AS DOUBLE) AS value, TRY_CAST(minutes AS DOUBLE) AS minutes,
    TRY_CAST(pts AS DOUBLE) AS pts, TRY_CAST(reb AS DOUBLE) AS reb, TRY_CAST(ast AS DOUBLE) AS ast,
    TRY_CAST(stl AS DOUBLE) AS stl, TRY_CAST(blk AS DOUBLE) AS blk, TRY_CAST(tov AS DOUBLE) AS tov,
    coalesce((pieces[3] = 'PG')::INTEGER, 0) AS is_pg, coalesce((pieces[3] = 'SG')::INTEGER, 0) AS is_sg,
    coalesce((pieces[3] = 'SF')::INTEGER, 0) AS is_sf, coalesce((pieces[3] = 'PF')::INTEGER, 0) AS is_pf,
    coalesce((pieces[3] = 'C')::INTEGER, 0) AS is_c
  FROM proj_cur
)"""

ROSTERS_CTE = PLAYER_GAMES_CTE + f""",
keyed_games AS (
  SELECT pg.*, {_name_key('pg.player')} AS name_key
  FROM player_games pg LEFT JOIN name_aliases al ON pg.player = al.alias
), slates AS (
  SELECT DISTINCT league, slate_date AS as_of FROM projection_rows
), roster_window AS (
  SELECT s.league, s.as_of, k.name_key, k.game_date, k.team,
    row_number() OVER (PARTITION BY s.league, s.as_of, k.name_key ORDER BY k.game_date DESC, k.team DESC) AS rn
  FROM slates s JOIN keyed_games k
    ON s.league = k.league AND k.game_date BETWEEN s.as_of - 28 AND s.as_of - 1
), rosters AS (
  SELECT league, as_of, name_key AS player, team FROM roster_window WHERE rn = 1
)"""

PREPARED_CTE = ROSTERS_CTE + "," + POOL_CTE + f""",
pool_keyed AS (
  SELECT p.*, {_name_key('p.player')} AS name_key
  FROM pool p LEFT JOIN name_aliases al ON p.player = al.alias
), pool_rostered AS (
  SELECT p.*, {_canonical('p.team')} AS t_home, {_canonical('p.opp')} AS t_away,
    coalesce(r.team, 'UNK') AS player_team
  FROM pool_keyed p LEFT JOIN rosters r
    ON p.league = r.league AND p.slate_date = r.as_of AND p.name_key = r.player
), prepared AS (
  SELECT league, slate_date, player AS name, name_key, pos,
    CASE WHEN coalesce(player_team = t_home, false) THEN t_home ELSE t_away END AS team,
    CASE WHEN coalesce(player_team = t_home, false) THEN t_away ELSE t_home END AS opp,
    player_team,
    CASE WHEN coalesce(player_team = t_home, false) THEN 'Home' ELSE 'Away' END AS loc,
    fp, cost, is_pg, is_sg, is_sf, is_pf, is_c
  FROM pool_rostered
)"""

SAVED_CTE = """
saved_latest AS (
  SELECT league, slate_date, max(saved_at) AS f FROM saved_lineups GROUP BY league, slate_date
), saved_cur AS (
  SELECT s.* FROM saved_lineups s JOIN saved_latest l
    ON s.league = l.league AND s.slate_date = l.slate_date AND s.saved_at = l.f
)"""

INGEST_PROJECTIONS = f"WITH {POOL_CTE} SELECT * FROM pool"

PARSE_PLAYER_CELLS = f"""WITH cells AS (
  SELECT DISTINCT player AS cell FROM projection_rows WHERE player IS NOT NULL
), split AS (SELECT cell, {_pieces('cell')} AS pieces FROM cells)
SELECT cell, pieces[2] AS name, pieces[3] AS pos, pieces[6] AS team, pieces[4] AS opp, pieces[7] AS game FROM split"""

PARSE_SALARIES = f"""SELECT cost AS cost_text, {_SALARY} AS cost
FROM (SELECT DISTINCT cost FROM projection_rows WHERE cost IS NOT NULL)"""

NORMALIZE_NAMES = f"""WITH names AS (
  SELECT starters AS raw FROM box_rows WHERE starters NOT IN ('Reserves', 'Team Totals')
  UNION
  SELECT {_pieces('player')}[2] FROM projection_rows
)
SELECT n.raw, {_name_key('n.raw')} AS name_key
FROM names n LEFT JOIN name_aliases al ON n.raw = al.alias
WHERE n.raw IS NOT NULL"""

TRANSLATE_TEAM_CODES = f"""WITH codes AS (
  SELECT code AS raw_code FROM team_map
  UNION SELECT {_pieces('player')}[4] FROM projection_rows
  UNION SELECT {_pieces('player')}[6] FROM projection_rows
  UNION SELECT team FROM saved_lineups UNION SELECT opp FROM saved_lineups
  UNION SELECT player_team FROM saved_lineups WHERE player_team <> 'UNK'
)
SELECT raw_code, {_canonical('raw_code')} AS code FROM codes WHERE raw_code IS NOT NULL"""

UPDATE_ROSTERS = f"WITH {ROSTERS_CTE} SELECT * FROM rosters"

PLAYER_TEAM_STINTS = f"""WITH {ROSTERS_CTE},
stints AS (SELECT league, name_key, team, max(game_date) AS last_date FROM keyed_games GROUP BY ALL)
SELECT league, name_key AS player, team, last_date,
  count(*) OVER (PARTITION BY league, name_key) AS n_teams
FROM stints"""

PREPARE_PROJECTIONS = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

UNMATCHED_PROJECTION_PLAYERS = f"""WITH {PREPARED_CTE}
SELECT DISTINCT league, slate_date, name, name_key FROM prepared WHERE player_team = 'UNK'"""

LATEST_SAVED_LINEUPS = f"""WITH {SAVED_CTE}
SELECT league, slate_date, round, name, pos, team, opp, player_team, loc, fp, cost, saved_at FROM saved_cur"""

SAVED_LINEUP_CHECKS = f"""WITH {SAVED_CTE}
SELECT league, slate_date, round, count(*) AS n_players, sum(cost)::BIGINT AS total_cost, sum(fp) AS total_fp,
  count(*) = 9 AND count(*) FILTER (WHERE pos = 'PG') = 2 AND count(*) FILTER (WHERE pos = 'SG') = 2
    AND count(*) FILTER (WHERE pos = 'SF') = 2 AND count(*) FILTER (WHERE pos = 'PF') = 2
    AND count(*) FILTER (WHERE pos = 'C') = 1 AS quota_ok,
  sum(cost) > 60000 AS over_cap
FROM saved_cur GROUP BY league, slate_date, round"""

COMPARED_CTE = PLAYER_GAMES_CTE + "," + SAVED_CTE + f""",
actual AS (
  SELECT pg.league, pg.game_date, {_name_key('pg.player')} AS name_key, max(pg.fp) AS actual
  FROM player_games pg LEFT JOIN name_aliases al ON pg.player = al.alias
  GROUP BY ALL
), saved_keyed AS (
  SELECT s.*, {_name_key('s.name')} AS name_key
  FROM saved_cur s LEFT JOIN name_aliases al ON s.name = al.alias
  WHERE EXISTS (SELECT 1 FROM player_games pg WHERE pg.league = s.league AND pg.game_date = s.slate_date)
), compared AS (
  SELECT s.league, s.slate_date, s.round, s.name, {_canonical('s.team')} AS team, {_canonical('s.opp')} AS opp,
    s.player_team, s.loc, s.fp, a.actual
  FROM saved_keyed s LEFT JOIN actual a
    ON s.league = a.league AND s.slate_date = a.game_date AND s.name_key = a.name_key
)"""

PROJECTED_VS_ACTUAL = f"WITH {COMPARED_CTE} SELECT * FROM compared"

LINEUP_ROUND_SCORES = f"""WITH {COMPARED_CTE}
SELECT league, slate_date, round, sum(fp) AS projected, coalesce(sum(actual), 0.0) AS actual,
  count(*) FILTER (WHERE actual IS NULL) AS missing
FROM compared GROUP BY league, slate_date, round"""

ONE_HOT_TEAMS = f"""WITH {TEAM_GAMES_CTE},
as_of AS (SELECT DISTINCT league, slate_date AS as_of FROM projection_rows),
history AS (
  SELECT a.league, a.as_of, g.offense, g.defense FROM as_of a JOIN team_games g ON a.league = g.league
  WHERE g.game_date <= a.as_of - 1 AND g.game_date >= greatest(a.as_of - 16, DATE '2020-12-22')
), rated AS (
  SELECT league, as_of, offense AS team FROM history UNION SELECT league, as_of, defense FROM history
), indexed AS (
  SELECT *, (row_number() OVER (PARTITION BY league, as_of ORDER BY team) - 1)::INTEGER AS team_index,
    count(*) OVER (PARTITION BY league, as_of) AS n
  FROM rated
)
SELECT league, as_of, team, team_index,
  list_transform(range(n), lambda i: CASE WHEN i = team_index THEN 1 ELSE 0 END) AS one_hot
FROM indexed"""

MOMENTS_CTE = PLAYER_GAMES_CTE + """,
moments AS (
  SELECT league, player, avg(fp) AS fp_mean, coalesce(stddev_samp(fp), 1.0) AS fp_std
  FROM player_games GROUP BY league, player
), profiles AS (
  SELECT league, player, count(*) AS games, avg(pts) AS pts, avg(trb) AS trb, avg(ast) AS ast,
    avg(stl) AS stl, avg(blk) AS blk, avg(tov) AS tov, avg(fp) AS fp
  FROM player_games GROUP BY league, player
)"""

PLAYER_PROFILES = f"WITH {MOMENTS_CTE} SELECT * FROM profiles"

PLAYER_MOMENTS = f"WITH {MOMENTS_CTE} SELECT * FROM moments"

PLAYER_ZSCORE = f"""WITH {MOMENTS_CTE}
SELECT g.league, g.game_date, g.team, g.player, g.opp,
  CASE WHEN m.fp_std = 0 THEN NULL ELSE (g.fp - m.fp_mean) / m.fp_std END AS z
FROM player_games g JOIN moments m ON g.league = m.league AND g.player = m.player"""

QUALIFIED_PLAYERS = f"WITH {MOMENTS_CTE} SELECT league, player, fp_mean FROM moments WHERE fp_mean > 15"

NORMALIZE_PROFILES = f"""WITH {MOMENTS_CTE},
q AS (
  SELECT p.*, sqrt(p.pts * p.pts + p.trb * p.trb + p.ast * p.ast + p.stl * p.stl + p.blk * p.blk
    + p.tov * p.tov + p.fp * p.fp) AS norm
  FROM profiles p JOIN moments m ON p.league = m.league AND p.player = m.player
  WHERE m.fp_mean > 15
)
SELECT league, player, [pts / norm, trb / norm, ast / norm, stl / norm, blk / norm, tov / norm, fp / norm] AS vector
FROM q"""

BOX_QUARANTINE_COUNTS = f"""WITH q AS ({BOX_INGEST_QUARANTINE})
SELECT league, game_date, reason, count(*) AS rows FROM q GROUP BY league, game_date, reason"""


def _rating_ctes(rows: str, keys: list[str], value: str, steps: int, stop: bool, prefix: str) -> str:
    """Unrolled rating iteration over the CTE ``rows`` (keys..., offense, defense, value).

    Produces CTEs ``{prefix}o{steps}`` (keys..., team, o) and ``{prefix}d{steps}``
    (keys..., team, d).  With ``stop`` a fit whose residual test passes keeps its
    values, which then pass the test again at every later step.
    """
    k = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{x} = {b}.{x}" for x in keys)

    p = prefix
    parts = [
        f"{p}o0 AS (SELECT {k}, offense AS team, avg({value}) AS o FROM {rows} GROUP BY {k}, offense)",
        f"{p}d0 AS (SELECT {k}, defense AS team, avg({value}) AS d FROM {rows} GROUP BY {k}, defense)",
    ]
    sel = ", ".join(f"n.{x}" for x in keys)
    for i in range(steps):
        parts.append(
            f"{p}r{i} AS (SELECT x.*, o.o AS ro, d.d AS rd FROM {rows} x "
            f"JOIN {p}o{i} o ON {on('x', 'o')} AND x.offense = o.team "
            f"JOIN {p}d{i} d ON {on('x', 'd')} AND x.defense = d.team)"
        )
        new_o = f"SELECT {k}, offense AS team, avg({value} + (ro - rd) / 2) AS o FROM {p}r{i} GROUP BY {k}, offense"
        new_d = f"SELECT {k}, defense AS team, avg({value} + (rd - ro) / 2) AS d FROM {p}r{i} GROUP BY {k}, defense"
        if stop:
            parts.append(f"{p}s{i} AS (SELECT {k}, 2 * sum(abs(2 * {value} - ro - rd)) < 1 AS stop FROM {p}r{i} GROUP BY {k})")
            parts.append(
                f"{p}o{i + 1} AS (SELECT {sel}, n.team, CASE WHEN s.stop THEN q.o ELSE n.o END AS o FROM ({new_o}) n "
                f"JOIN {p}o{i} q ON {on('n', 'q')} AND n.team = q.team JOIN {p}s{i} s ON {on('n', 's')})"
            )
            parts.append(
                f"{p}d{i + 1} AS (SELECT {sel}, n.team, CASE WHEN s.stop THEN q.d ELSE n.d END AS d FROM ({new_d}) n "
                f"JOIN {p}d{i} q ON {on('n', 'q')} AND n.team = q.team JOIN {p}s{i} s ON {on('n', 's')})"
            )
        else:
            parts.append(f"{p}o{i + 1} AS ({new_o})")
            parts.append(f"{p}d{i + 1} AS ({new_d})")
    return ",\n".join(parts)


def _rating_result(keys: list[str], steps: int, prefix: str) -> str:
    k = ", ".join(f"t.{x}" for x in keys)
    on_o = " AND ".join(f"t.{x} = o.{x}" for x in keys)
    on_d = " AND ".join(f"t.{x} = d.{x}" for x in keys)
    return (
        f"SELECT {k}, t.team, o.o AS ortg, d.d AS drtg FROM "
        f"(SELECT {', '.join(keys)}, team FROM {prefix}o{steps} UNION SELECT {', '.join(keys)}, team FROM {prefix}d{steps}) t "
        f"LEFT JOIN {prefix}o{steps} o ON {on_o} AND t.team = o.team "
        f"LEFT JOIN {prefix}d{steps} d ON {on_d} AND t.team = d.team"
    )


_HISTORY_PART = """
hist_as_of AS (SELECT DISTINCT league, slate_date AS as_of FROM projection_rows),
history AS (
  SELECT a.league, a.as_of, g.game_date, g.offense, g.defense, g.score::DOUBLE AS score
  FROM hist_as_of a JOIN team_games g ON a.league = g.league
  WHERE g.game_date <= a.as_of - 1 AND g.game_date >= greatest(a.as_of - 16, DATE '2020-12-22')
)"""

_SLATE_RATINGS_PART = (
    _rating_ctes("history", ["league", "as_of"], "score", 50, True, "sr_")
    + f",\nslate_ratings AS ({_rating_result(['league', 'as_of'], 50, 'sr_')})"
)

_DEFENSE_PART = """
fp_days AS (SELECT DISTINCT league, game_date AS as_of FROM games),
fp_rows AS (
  SELECT a.league, a.as_of, t.offense, t.defense, t.fp
  FROM fp_days a JOIN team_game_fp t ON a.league = t.league
  WHERE t.game_date BETWEEN a.as_of - 15 AND a.as_of
),
""" + _rating_ctes("fp_rows", ["league", "as_of"], "fp", 20, False, "fp_") + """,
defense_scores AS (SELECT league, as_of, team AS defense, d AS drtg FROM fp_d20)"""

_CONTEXT_PART = f"""
slate_list AS (SELECT DISTINCT league, slate_date FROM pool),
slate_teams AS (
  SELECT DISTINCT league, slate_date, {_canonical('team')} AS team FROM pool WHERE team IS NOT NULL
  UNION
  SELECT DISTINCT league, slate_date, {_canonical('opp')} FROM pool WHERE opp IS NOT NULL
), slate_context AS (
  SELECT s.league, s.slate_date, avg(r.ortg) AS ortg, avg(r.drtg) AS drtg,
    count(t.team) / 2.0::DOUBLE AS games
  FROM slate_list s
  LEFT JOIN slate_teams t ON s.league = t.league AND s.slate_date = t.slate_date
  LEFT JOIN slate_ratings r ON t.league = r.league AND t.slate_date = r.as_of AND t.team = r.team
  GROUP BY s.league, s.slate_date
)"""

_FEATURES_PART = f"""
featured AS (
  SELECT s.league, s.slate_date, s.round, s.name, {_canonical('s.team')} AS team, {_canonical('s.opp')} AS opp,
    s.fp, s.cost, s.blk, s.stl, s.minutes, s.tov, s.reb, s.ast, s.value, s.pts
  FROM saved_cur s
), features AS (
  SELECT f.*, c.ortg, c.drtg, c.games, own.ortg AS l_ortg, vs.drtg AS l_drtg, ds.drtg AS dscore
  FROM featured f
  LEFT JOIN slate_context c ON f.league = c.league AND f.slate_date = c.slate_date
  LEFT JOIN slate_ratings own ON f.league = own.league AND f.slate_date = own.as_of AND f.team = own.team
  LEFT JOIN slate_ratings vs ON f.league = vs.league AND f.slate_date = vs.as_of AND f.opp = vs.team
  LEFT JOIN defense_scores ds ON f.league = ds.league AND f.slate_date - 1 = ds.as_of AND f.opp = ds.defense
)"""

TEAM_RATINGS = (
    f"WITH {TEAM_GAMES_CTE},\nseason AS (SELECT league, offense, defense, score::DOUBLE AS score FROM team_games),\n"
    + _rating_ctes("season", ["league"], "score", 50, True, "tr_")
    + "\n"
    + _rating_result(["league"], 50, "tr_")
)

TEAM_RATINGS_ALL_DATES = f"WITH {TEAM_GAMES_CTE}, {_HISTORY_PART}, {_SLATE_RATINGS_PART} SELECT * FROM slate_ratings"

FP_DEFENSE_SCORES = f"WITH {PLAYER_GAMES_CTE}, {_DEFENSE_PART} SELECT * FROM defense_scores"

SLATE_CONTEXT = f"WITH {TEAM_GAMES_CTE}, {_HISTORY_PART}, {_SLATE_RATINGS_PART}, {POOL_CTE}, {_CONTEXT_PART} SELECT * FROM slate_context"

_ALL_FEATURES = (
    f"WITH {PLAYER_GAMES_CTE}, {_HISTORY_PART}, {_SLATE_RATINGS_PART}, {_DEFENSE_PART}, "
    f"{POOL_CTE}, {_CONTEXT_PART}, {SAVED_CTE}, {_FEATURES_PART}"
)

BUILD_FEATURES = f"""{_ALL_FEATURES}
SELECT league, slate_date, round, name, team, opp, fp, cost, ortg, drtg, games, l_ortg, l_drtg, dscore FROM features"""

FEATURE_MATRIX = f"""{_ALL_FEATURES}
SELECT league, slate_date, round, name,
  [blk, cost, drtg, games, stl, l_drtg, minutes, l_ortg, tov, reb, ast, value, fp, ortg, pts, dscore]::DOUBLE[] AS features
FROM features"""

# The streams end equal to the batch jobs over the same tables.
STREAM_BOX_SCORES = INGEST_BOX_SCORES
STREAM_SCOREBOARD_GAMES = SCOREBOARD_GAMES
STREAM_PROJECTIONS = INGEST_PROJECTIONS

SLATE_FEASIBILITY = f"""WITH {PREPARED_CTE},
eligible AS (
  SELECT *, row_number() OVER (
    PARTITION BY league, slate_date, name
    ORDER BY fp DESC, cost ASC, pos DESC, team DESC, opp DESC, player_team DESC, loc DESC) AS pick
  FROM prepared
  WHERE pos IN ('PG', 'SG', 'SF', 'PF', 'C') AND fp IS NOT NULL AND cost IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, slate_date, pos ORDER BY cost, name) AS r
  FROM eligible WHERE pick = 1
), quota AS (
  SELECT * FROM (VALUES ('PG', 2), ('SG', 2), ('SF', 2), ('PF', 2), ('C', 1)) AS q(pos, n)
), per_pos AS (
  SELECT r.league, r.slate_date, r.pos, sum(r.cost) AS c, count(*) AS k, max(q.n) AS n
  FROM ranked r JOIN quota q ON r.pos = q.pos WHERE r.r <= q.n
  GROUP BY r.league, r.slate_date, r.pos
), per_slate AS (
  SELECT league, slate_date, sum(c) AS c, count(*) FILTER (WHERE k = n) AS full_positions
  FROM per_pos GROUP BY league, slate_date
), pool_slates AS (SELECT DISTINCT league, slate_date FROM pool)
SELECT s.league, s.slate_date,
  CASE WHEN p.full_positions = 5 THEN p.c::BIGINT END AS min_cost,
  coalesce(p.full_positions = 5 AND p.c <= 60000, false) AS feasible
FROM pool_slates s LEFT JOIN per_slate p ON s.league = p.league AND s.slate_date = p.slate_date"""

RECONCILE_RESULTS = f"""WITH {GAMES_CTE}, {CURRENT_BOX_CTE},
page_rows AS (
  SELECT league, game_date, {_canonical('home')} AS home, table_no, n_tables,
    CASE WHEN {_PLAYED} THEN coalesce(TRY_CAST(pts AS BIGINT), 0) ELSE 0 END AS points
  FROM box_cur
), sides AS (
  SELECT league, game_date, home,
    sum(CASE WHEN table_no > 0 AND table_no = n_tables // 2 THEN points ELSE 0 END)::BIGINT AS home_points,
    sum(CASE WHEN table_no = 0 THEN points ELSE 0 END)::BIGINT AS away_points
  FROM page_rows GROUP BY ALL
)
SELECT league, game_date, home, g.home_score, g.away_score, s.home_points, s.away_points,
  CASE WHEN s.home_points IS NULL THEN 'no_page' WHEN g.home_score IS NULL THEN 'no_game'
    WHEN g.home_score <> s.home_points OR g.away_score <> s.away_points THEN 'differs' ELSE 'ok' END AS status
FROM games g FULL JOIN sides s USING (league, game_date, home)"""

PROJECTION_ACCURACY = f"""WITH {PREPARED_CTE},
best_games AS (
  SELECT *, row_number() OVER (PARTITION BY league, game_date, name_key ORDER BY fp DESC, team, player) AS rn FROM keyed_games
), errors AS (
  SELECT p.league, unnest(['fp', 'pts', 'reb', 'ast', 'stl', 'blk', 'tov']) AS stat,
    unnest([p.fp - g.fp, p.pts - g.pts, p.reb - g.trb, p.ast - g.ast, p.stl - g.stl, p.blk - g.blk, p.tov - g.tov]) AS error
  FROM pool_keyed p JOIN best_games g
    ON p.league = g.league AND p.slate_date = g.game_date AND p.name_key = g.name_key AND g.rn = 1
)
SELECT league, stat, count(error) AS compared, avg(error) AS bias, avg(abs(error)) AS mae
FROM errors WHERE error IS NOT NULL GROUP BY league, stat"""
