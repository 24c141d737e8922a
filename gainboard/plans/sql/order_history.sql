-- Joined boss history in report order, numbered from 1.
SELECT row_number() OVER (ORDER BY p.team ASC NULLS LAST, p.rsn, b.boss_name, b.created_date ASC NULLS LAST,
                                   b.id) AS position,
       b.id, p.rsn, p.team, b.boss_name, b.kills, b.created_date
FROM bossing b JOIN players p ON b.player_id = p.id
