-- The stored raw table holds exactly the input rows.
SELECT element, name, position, team, league, season, GW, fixture, opponent_team, was_home, kickoff_time, minutes, total_points, goals_scored, assists, clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps, influence, creativity, threat, ict_index, value, selected, transfers_in, transfers_out, transfers_balance, team_h_score, team_a_score, source_file, loaded_at FROM player_gameweeks
