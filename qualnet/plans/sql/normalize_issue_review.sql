with nr as (select *, case when threshop = 'greater than' then 'gt' when threshop = 'less than' then 'lt' end threshold_operator,
    case when finalflag = 'Continue to flag' then 1 when finalflag = 'Stop flagging' then 2
         when finalflag = 'Continue flagging with new threshold' then 3 when finalflag = 'Other' then 4 end rc_finalflag
  from issue_review)
select * from nr where rc_finalflag in (2, 3) or (rc_finalflag = 1 and app = 'studyqa')
