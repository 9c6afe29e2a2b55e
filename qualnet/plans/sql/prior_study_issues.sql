select site, check_name_app, finalflag from issue_review where app = 'studyqa' and version = 'v58'
