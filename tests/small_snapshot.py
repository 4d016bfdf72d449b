"""A snapshot of ten synthetic listings, small enough to compute every report by hand."""

from roomtally.schema import REQUIRED_LISTING_COLUMNS
from tests.support import parse_csv_records

CSV = f'''{",".join(REQUIRED_LISTING_COLUMNS)}
1,"Loft, ""calme""",u1,10,Ana,h10,t,Louvre,Flat,Entire,t,0,0,0,0,2024-06-10,10,t
2,"Deux
lignes",u2,10,Ana,h10,f,Louvre,Flat,Entire,t,10,20,45,100,2024-06-11,9,YES
3,C,u3,20,,h20,T,Opéra,Flat,Private,T,10,60,90,365,2024-06-12,100,f
4,D,u4,20,Bo,h20,f,,House,Private,f,25,30,30,73,2024-06-30,n/a,1
,,,,,,,,,,,,,,,,,
5,E,u5,30,Cy,h30,,Opéra,,Entire,,n/a,15,9,,2024-06-12,,
6,F,u6,,,,f,Louvre,House,,t,15,30,45,146,2024-07-01,0, t
7,G,u7,40,Di,h40,t,Temple,Flat,Entire,t,45,60,90,365,2024-07-02,3,true
8,H,u8,10,Ana,h10,,Temple,Boat,Entire,t,3,6,9,0,2024-02-30,3,no
9,I,u9,50,Ed,h50,f,Temple,Flat,Entire,f,6,12,18,73,,12.0,y
,J,u10,50,Ed,h50,f,Louvre,Flat,Private,t,30,60,90,365,2024-07-03,4,f
'''
RECORDS = parse_csv_records(CSV.encode())
