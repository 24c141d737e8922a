-- Boss rows with their player's name and team.
SELECT b.id, b.player_id, p.rsn, p.team, b.boss_name, b.kills, b.ehb, b.created_date
FROM bossing b JOIN players p ON b.player_id = p.id
