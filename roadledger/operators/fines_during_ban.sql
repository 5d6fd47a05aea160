SELECT f.fine_id, f.driver_id, f.issued_on, count(*) AS bans,
       arg_max(b.ban_id, (b.issued_on, b.ban_id)) AS ban_id
FROM fines f JOIN bans b ON b.driver_id = f.driver_id AND b.issued_on < f.issued_on AND b.duration > 0
  AND (b.duration >= 9999 OR date_diff('day', b.issued_on, f.issued_on) < b.duration)
GROUP BY ALL
